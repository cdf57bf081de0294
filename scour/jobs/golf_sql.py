"""What the golf jobs return, as SQL (DuckDB dialect) over the raw tables under their names."""

from __future__ import annotations

from scour.jobs.sql_text import fold, rounded_mean

ROUNDS_PARSED = """
  CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE)
       WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"""

ROUNDS_CLEAN_CTE = f"""
repaired AS (
  SELECT
    CASE WHEN {fold('course')} = {fold("'Upchurch River Valley (Soth)'")} THEN 'Upchurch River Valley (South)' ELSE course END AS course,
    CASE WHEN pd = DATE '2027-10-12' THEN DATE '2024-10-12' ELSE pd END AS date,
    CASE WHEN hole = 33 THEN 3 ELSE hole END AS hole,
    score,
    nullif(CASE WHEN {fold('fairway_hit')} = 'm' THEN 'N' ELSE fairway_hit END, '') AS fairway_hit,
    CASE WHEN {fold('gir')} = 'm' THEN 'N' ELSE gir END AS gir,
    CASE WHEN putts = 5 THEN 3 ELSE putts END AS putts
  FROM (SELECT *, {ROUNDS_PARSED} AS pd FROM golf_rounds)
),
keyed AS (SELECT *, CAST(course AS VARCHAR) || CAST(hole AS VARCHAR) AS id FROM repaired),
rounds AS (
  SELECT * FROM keyed WHERE course IS NULL OR hole IS NULL OR date IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {fold('course')}, hole, date
      ORDER BY course ASC NULLS FIRST, date ASC NULLS FIRST, hole ASC NULLS FIRST, score ASC NULLS FIRST,
               fairway_hit ASC NULLS FIRST, gir ASC NULLS FIRST, putts ASC NULLS FIRST, id ASC NULLS FIRST) AS rn
    FROM keyed WHERE course IS NOT NULL AND hole IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
),
matched AS (
  SELECT r.*, c.par FROM rounds r JOIN golf_courses c
    ON {fold('r.course')} = {fold('c.course')} AND r.hole = c.hole
)"""

COURSES_CHECK_SQL = """
SELECT course, hole, par, length, tee, CAST(course AS VARCHAR) || CAST(hole AS VARCHAR) AS id,
       coalesce(hole < 1 OR hole > 18, false) AS bad_hole, coalesce(par < 3 OR par > 5, false) AS bad_par
FROM golf_courses WHERE hole < 1 OR hole > 18 OR par < 3 OR par > 5"""

COURSE_HOLE_FANOUT_SQL = f"""
SELECT min(course) AS course, hole, count(*) AS row_count, count(DISTINCT tee) AS tees,
       count(*) - count(DISTINCT (course, hole, par, length, tee)) AS repeats
FROM golf_courses WHERE hole IS NOT NULL
GROUP BY {fold('course')}, hole HAVING count(*) > 1
ORDER BY row_count DESC, course, hole"""

LENGTH_BY_COURSE_SQL = f"""
SELECT min(course) AS course, {rounded_mean('length', 2)} AS avg_length FROM golf_courses
GROUP BY {fold('course')} ORDER BY avg_length ASC NULLS LAST, course"""

LENGTH_BY_PAR_SQL = f"""
SELECT par, {rounded_mean('length', 2)} AS avg_length FROM golf_courses GROUP BY par ORDER BY par NULLS FIRST"""

ROUNDS_BAD_HOLES_SQL = "SELECT * FROM golf_rounds WHERE hole < 1 OR hole > 18"

ROUNDS_BAD_PUTTS_SQL = "SELECT * FROM golf_rounds WHERE putts < 0 OR putts > 4"

ROUNDS_UNPARSEABLE_DATES_SQL = f"SELECT * EXCLUDE (pd) FROM (SELECT *, {ROUNDS_PARSED} AS pd FROM golf_rounds) WHERE pd IS NULL"

ROUNDS_FLAG_VALUES_SQL = """
SELECT DISTINCT 'fairway_hit' AS flag, fairway_hit AS value FROM golf_rounds
UNION SELECT DISTINCT 'gir' AS flag, gir AS value FROM golf_rounds"""

ROUNDS_DUPLICATE_KEYS_SQL = f"""
SELECT min(course) AS course, hole, pd AS date, count(*) AS count
FROM (SELECT *, {ROUNDS_PARSED} AS pd FROM golf_rounds)
WHERE course IS NOT NULL AND hole IS NOT NULL AND pd IS NOT NULL
GROUP BY {fold('course')}, hole, pd HAVING count(*) > 1"""

ROUNDS_CLEAN_SQL = f"WITH {ROUNDS_CLEAN_CTE} SELECT * FROM rounds"

SCORE_TO_PAR_SQL = f"""
WITH {ROUNDS_CLEAN_CTE}
SELECT min(course) AS course, date, CAST(sum(score - par) AS BIGINT) AS to_par
FROM matched GROUP BY {fold('course')}, date
ORDER BY date DESC NULLS LAST, course ASC NULLS FIRST"""

SCORE_BY_PAR_SQL = f"""
WITH {ROUNDS_CLEAN_CTE}
SELECT par, {rounded_mean('score', 2)} AS avg_score FROM matched GROUP BY par ORDER BY par NULLS FIRST"""

COURSE_HIT_RATES_SQL = f"""
WITH {ROUNDS_CLEAN_CTE}
SELECT min(course) AS course, count(*) AS holes,
  CASE WHEN count(fairway_hit) > 0 THEN sum(CASE WHEN {fold('fairway_hit')} = 'y' THEN 1 ELSE 0 END) / count(fairway_hit) END AS fairway_rate,
  CASE WHEN count(gir) > 0 THEN sum(CASE WHEN {fold('gir')} = 'y' THEN 1 ELSE 0 END) / count(gir) END AS gir_rate,
  {rounded_mean('putts', 2)} AS avg_putts
FROM rounds GROUP BY {fold('course')}"""

_ROUNDS_RAW_PARSED = f"(SELECT *, {ROUNDS_PARSED} AS pd FROM golf_rounds)"

_BAD_FLAG = "((fairway_hit IS NOT NULL AND fairway_hit NOT IN ('Y', 'N')) OR (gir IS NOT NULL AND gir NOT IN ('Y', 'N')))"

ROUNDS_CLEAN_CHANGES_SQL = f"""
WITH {ROUNDS_CLEAN_CTE}, raw AS {_ROUNDS_RAW_PARSED}
SELECT 'course_renamed' AS rule, count(*) FILTER (WHERE {fold('course')} = {fold("'Upchurch River Valley (Soth)'")}
         AND course <> 'Upchurch River Valley (South)') AS rows FROM raw
UNION ALL SELECT 'date_unparseable', count(*) FILTER (WHERE pd IS NULL) FROM raw
UNION ALL SELECT 'date_2027_fixed', count(*) FILTER (WHERE pd = DATE '2027-10-12') FROM raw
UNION ALL SELECT 'hole_33_fixed', count(*) FILTER (WHERE hole = 33) FROM raw
UNION ALL SELECT 'fairway_m_fixed', count(*) FILTER (WHERE {fold('fairway_hit')} = 'm') FROM raw
UNION ALL SELECT 'gir_m_fixed', count(*) FILTER (WHERE {fold('gir')} = 'm') FROM raw
UNION ALL SELECT 'fairway_blank_nulled', count(*) FILTER (WHERE fairway_hit = '') FROM raw
UNION ALL SELECT 'putts_5_fixed', count(*) FILTER (WHERE putts = 5) FROM raw
UNION ALL SELECT 'duplicate_removed', (SELECT count(*) FROM golf_rounds) - (SELECT count(*) FROM rounds)"""

ROUNDS_BAD_DATES_SQL = f"""
SELECT * EXCLUDE (pd), pd AS parsed_date FROM {_ROUNDS_RAW_PARSED}
WHERE pd < DATE '2024-01-01' OR pd > current_date"""

ROUNDS_AUDIT_FINDINGS_SQL = f"""
SELECT 'bad_hole' AS rule, * EXCLUDE (pd) FROM {_ROUNDS_RAW_PARSED} WHERE hole < 1 OR hole > 18
UNION ALL SELECT 'bad_putts', * EXCLUDE (pd) FROM {_ROUNDS_RAW_PARSED} WHERE putts < 0 OR putts > 4
UNION ALL SELECT 'unparseable_date', * EXCLUDE (pd) FROM {_ROUNDS_RAW_PARSED} WHERE pd IS NULL
UNION ALL SELECT 'bad_date', * EXCLUDE (pd) FROM {_ROUNDS_RAW_PARSED} WHERE pd < DATE '2024-01-01' OR pd > current_date
UNION ALL SELECT 'bad_flag', * EXCLUDE (pd) FROM {_ROUNDS_RAW_PARSED} WHERE {_BAD_FLAG}"""

SCORE_TYPE_COUNTS_SQL = f"""
WITH {ROUNDS_CLEAN_CTE}
SELECT par, count(*) AS holes,
  count(*) FILTER (WHERE score - par <= -2) AS eagles_or_better,
  count(*) FILTER (WHERE score - par = -1) AS birdies,
  count(*) FILTER (WHERE score - par = 0) AS pars,
  count(*) FILTER (WHERE score - par = 1) AS bogeys,
  count(*) FILTER (WHERE score - par >= 2) AS double_bogeys_or_worse
FROM matched WHERE score IS NOT NULL GROUP BY par ORDER BY par NULLS FIRST"""

ROUND_FORM_SQL = f"""
WITH {ROUNDS_CLEAN_CTE},
played AS (
  SELECT date, min(course) AS course, count(*) AS holes, CAST(sum(score - par) AS BIGINT) AS to_par
  FROM matched WHERE date IS NOT NULL AND score IS NOT NULL AND par IS NOT NULL GROUP BY date, {fold('course')})
SELECT date, course, holes, to_par, CAST(18 * sum(to_par) OVER latest AS DOUBLE) / sum(holes) OVER latest AS form
FROM played WINDOW latest AS (ORDER BY date, course ROWS 19 PRECEDING)
ORDER BY date DESC, course"""
