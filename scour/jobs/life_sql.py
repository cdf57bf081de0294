"""What the life expectancy jobs return, as SQL (DuckDB dialect) over the raw tables under their names."""

from __future__ import annotations

from scour.jobs.sql_text import fold, rounded_mean

LIFE_NUMBER = "CASE WHEN life_expectancy = '' THEN 0 ELSE TRY_CAST(life_expectancy AS DECIMAL(30,4)) END"

LIFE_CLEAN_CTE = f"""
keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {fold('country')}, year ORDER BY row_id) AS rn
    FROM life_expectancy WHERE country IS NOT NULL AND year IS NOT NULL) WHERE rn = 1
),
donors AS (
  SELECT {fold('country')} AS fc,
    bool_or({fold('status')} = 'developing') AS has_developing,
    bool_or({fold('status')} = 'developed') AS has_developed
  FROM keyed GROUP BY 1
),
tenths AS (
  SELECT {fold('country')} AS fc, year,
    CAST(TRY_CAST(life_expectancy AS DECIMAL(30,1)) * 10 AS BIGINT) AS v10
  FROM keyed
),
filled AS (
  SELECT k.row_id, k.country, k.year,
    CASE WHEN k.status = '' AND d.has_developing THEN 'Developing'
         WHEN k.status = '' AND d.has_developed THEN 'Developed' ELSE k.status END AS status,
    CASE WHEN k.life_expectancy = '' AND p.v10 IS NOT NULL AND x.v10 IS NOT NULL THEN
      CAST(((p.v10 + x.v10) // 2 + CASE WHEN (p.v10 + x.v10) % 2 = 1 AND ((p.v10 + x.v10) // 2) % 2 = 1 THEN 1 ELSE 0 END) // 10 AS VARCHAR)
      || '.' ||
      CAST(((p.v10 + x.v10) // 2 + CASE WHEN (p.v10 + x.v10) % 2 = 1 AND ((p.v10 + x.v10) // 2) % 2 = 1 THEN 1 ELSE 0 END) % 10 AS VARCHAR)
    ELSE k.life_expectancy END AS life_expectancy,
    k.adult_mortality, k.infant_deaths, k.under_five_deaths, k.bmi, k.gdp, k.schooling
  FROM keyed k
  JOIN donors d ON d.fc = {fold('k.country')}
  LEFT JOIN tenths p ON p.fc = {fold('k.country')} AND p.year = k.year - 1
  LEFT JOIN tenths x ON x.fc = {fold('k.country')} AND x.year = k.year + 1
),
clean AS (
  SELECT * FROM filled
  UNION ALL
  SELECT * FROM life_expectancy WHERE country IS NULL OR year IS NULL
),
panel AS (
  SELECT *, {LIFE_NUMBER} AS life FROM clean WHERE country IS NOT NULL AND year IS NOT NULL
)"""

LIFE_DUPLICATE_COUNTRY_YEARS_SQL = f"""
SELECT min(country) AS country, year, count(*) AS count FROM life_expectancy
WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY {fold('country')}, year HAVING count(*) > 1"""

LIFE_SURPLUS_ROWS_SQL = f"""
SELECT row_id, country, year, row_num FROM (
  SELECT row_id, country, year,
         CAST(row_number() OVER (PARTITION BY {fold('country')}, year ORDER BY row_id) AS INTEGER) AS row_num
  FROM life_expectancy WHERE country IS NOT NULL AND year IS NOT NULL) WHERE row_num > 1"""

LIFE_BLANK_STATUS_SQL = "SELECT * FROM life_expectancy WHERE status = ''"

LIFE_BLANK_EXPECTANCY_SQL = """
SELECT row_id, country, year, life_expectancy FROM life_expectancy WHERE life_expectancy = ''"""

LIFE_STATUS_VALUES_SQL = "SELECT DISTINCT status FROM life_expectancy WHERE status <> ''"

DEVELOPING_COUNTRIES_SQL = f"""
SELECT DISTINCT country FROM life_expectancy
WHERE country IS NOT NULL AND {fold('status')} = 'developing'"""

LIFE_YEAR_GAPS_SQL = """
WITH y AS (SELECT DISTINCT country, year FROM life_expectancy WHERE country IS NOT NULL AND year IS NOT NULL),
     span AS (SELECT country, min(year) AS lo, max(year) AS hi FROM y GROUP BY country),
     cand AS (SELECT country, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS missing_year FROM span WHERE hi - lo > 1)
SELECT c.country, c.missing_year FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.country = c.country AND y.year = c.missing_year)"""

LIFE_MIXED_STATUS_COUNTRIES_SQL = f"""
SELECT country,
       sum(CASE WHEN {fold('status')} = 'developing' THEN 1 ELSE 0 END) AS developing_rows,
       sum(CASE WHEN {fold('status')} = 'developed' THEN 1 ELSE 0 END) AS developed_rows
FROM life_expectancy WHERE country IS NOT NULL GROUP BY country
HAVING developing_rows > 0 AND developed_rows > 0"""

LIFE_CLEAN_SQL = f"WITH {LIFE_CLEAN_CTE} SELECT * FROM clean"

LIFE_RANGE_BY_COUNTRY_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT min(country) AS country, CAST(min(life) AS DOUBLE) AS min_life, CAST(max(life) AS DOUBLE) AS max_life,
       CAST(round_even(max(life) - min(life), 1) AS DOUBLE) AS life_increase
FROM panel GROUP BY {fold('country')} HAVING min(life) <> 0 AND max(life) <> 0
ORDER BY life_increase DESC NULLS LAST, country ASC NULLS FIRST"""

LIFE_BY_YEAR_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT year, {rounded_mean('life', 2, 'half_even', 4)} AS avg_life
FROM panel WHERE life <> 0 GROUP BY year ORDER BY year"""

LIFE_VS_GDP_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT * FROM (
  SELECT min(country) AS country, {rounded_mean('life', 2, 'half_even', 4)} AS avg_life, {rounded_mean('gdp', 2)} AS avg_gdp
  FROM panel GROUP BY {fold('country')}) WHERE avg_life > 0 AND avg_gdp > 0"""

LIFE_BY_GDP_BAND_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT count(*) FILTER (WHERE gdp >= 1500) AS high_gdp_count,
       avg(CAST({LIFE_NUMBER} AS DOUBLE)) FILTER (WHERE gdp >= 1500) AS high_gdp_life,
       count(*) FILTER (WHERE gdp <= 1500) AS low_gdp_count,
       avg(CAST({LIFE_NUMBER} AS DOUBLE)) FILTER (WHERE gdp <= 1500) AS low_gdp_life
FROM clean"""

LIFE_BY_STATUS_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT status, count(DISTINCT {fold('country')}) AS countries, {rounded_mean('life', 1, 'half_even', 4)} AS avg_life
FROM panel GROUP BY status"""

LIFE_VS_BMI_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT * FROM (
  SELECT min(country) AS country, {rounded_mean('life', 2, 'half_even', 4)} AS avg_life,
         {rounded_mean('CAST(bmi AS DECIMAL(20,1))', 2, 'half_even', 1)} AS avg_bmi
  FROM panel GROUP BY {fold('country')}) WHERE avg_life > 0 AND avg_bmi > 0
ORDER BY avg_bmi DESC NULLS LAST, country ASC NULLS FIRST"""

CUMULATIVE_MORTALITY_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT country, year, life_expectancy, adult_mortality,
       CAST(sum(adult_mortality) OVER (PARTITION BY {fold('country')} ORDER BY year
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_total
FROM panel"""


def _half_even_tenths(num: str, den: str) -> str:
    """Text of ``num / den`` tenths rounded half to even, written with one decimal."""
    q = f"(({num}) // ({den}))"
    r = f"(({num}) - {q} * ({den}))"
    t = f"({q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR))"


LIFE_CLEAN_CHANGES_SQL = f"""
WITH {LIFE_CLEAN_CTE}, pairs AS (
  SELECT c.status AS new_status, r.status AS old_status, c.life_expectancy AS new_life, r.life_expectancy AS old_life
  FROM clean c JOIN life_expectancy r USING (row_id))
SELECT 'duplicate_removed' AS rule, (SELECT count(*) FROM life_expectancy) - (SELECT count(*) FROM clean) AS rows
UNION ALL SELECT 'status_developing', count(*) FROM pairs WHERE old_status = '' AND new_status = 'Developing'
UNION ALL SELECT 'status_developed', count(*) FROM pairs WHERE old_status = '' AND new_status = 'Developed'
UNION ALL SELECT 'life_filled', count(*) FROM pairs WHERE old_life = '' AND new_life <> ''"""

LIFE_INTERPOLATION_PREVIEW_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT k.country, k.year, k.life_expectancy, x.life_expectancy AS next_value, p.life_expectancy AS prev_value,
  CASE WHEN tp.v10 IS NOT NULL AND tx.v10 IS NOT NULL THEN
    CAST(((tp.v10 + tx.v10) // 2 + CASE WHEN (tp.v10 + tx.v10) % 2 = 1 AND ((tp.v10 + tx.v10) // 2) % 2 = 1 THEN 1 ELSE 0 END) AS DOUBLE) / 10
  END AS proposed
FROM keyed k
JOIN keyed x ON {fold('x.country')} = {fold('k.country')} AND x.year = k.year + 1
JOIN keyed p ON {fold('p.country')} = {fold('k.country')} AND p.year = k.year - 1
JOIN tenths tx ON tx.fc = {fold('k.country')} AND tx.year = k.year + 1
JOIN tenths tp ON tp.fc = {fold('k.country')} AND tp.year = k.year - 1
WHERE k.life_expectancy = ''"""

LIFE_GDP_CORRELATION_SQL = f"""
WITH {LIFE_CLEAN_CTE}, per_country AS (
  SELECT * FROM (
    SELECT min(country) AS country, {rounded_mean('life', 2, 'half_even', 4)} AS avg_life, {rounded_mean('gdp', 2)} AS avg_gdp
    FROM panel GROUP BY {fold('country')}) WHERE avg_life > 0 AND avg_gdp > 0)
SELECT count(*) AS countries,
  CASE WHEN count(*) >= 2 AND stddev_pop(avg_life) > 0 AND stddev_pop(avg_gdp) > 0 THEN corr(avg_life, avg_gdp) END AS correlation
FROM per_country"""

LIFE_LINEAR_INTERPOLATION_SQL = f"""
WITH {LIFE_CLEAN_CTE},
nums AS (
  SELECT *, CAST(TRY_CAST(life_expectancy AS DECIMAL(30,1)) * 10 AS BIGINT) AS v10
  FROM clean WHERE country IS NOT NULL AND year IS NOT NULL),
framed AS (
  SELECT *,
    last_value(CASE WHEN v10 IS NOT NULL THEN year END IGNORE NULLS) OVER before_w AS ya,
    last_value(v10 IGNORE NULLS) OVER before_w AS va,
    first_value(CASE WHEN v10 IS NOT NULL THEN year END IGNORE NULLS) OVER after_w AS yb,
    first_value(v10 IGNORE NULLS) OVER after_w AS vb
  FROM nums
  WINDOW before_w AS (PARTITION BY {fold('country')} ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after_w AS (PARTITION BY {fold('country')} ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT row_id, country, year, status,
  CASE WHEN life_expectancy = '' AND ya IS NOT NULL AND yb IS NOT NULL
       THEN {_half_even_tenths('va * (yb - ya) + (vb - va) * (year - ya)', 'yb - ya')}
       ELSE life_expectancy END AS life_expectancy,
  adult_mortality, infant_deaths, under_five_deaths, bmi, gdp, schooling
FROM framed
UNION ALL
SELECT * FROM clean WHERE country IS NULL OR year IS NULL"""

LIFE_STATUS_SWITCHES_SQL = f"""
WITH {LIFE_CLEAN_CTE}, s AS (
  SELECT min(country) OVER (PARTITION BY {fold('country')}) AS country, year,
         lag(status) OVER (PARTITION BY {fold('country')} ORDER BY year) AS from_status, status AS to_status
  FROM panel WHERE status <> '')
SELECT * FROM s WHERE from_status IS NOT NULL AND {fold('from_status')} <> {fold('to_status')}"""

LIFE_TREND_BY_COUNTRY_SQL = f"""
WITH {LIFE_CLEAN_CTE}
SELECT min(country) AS country, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
  CAST(arg_min(life, year) AS DOUBLE) AS first_life, CAST(arg_max(life, year) AS DOUBLE) AS last_life,
  CAST(arg_max(life, year) - arg_min(life, year) AS DOUBLE) AS change, round(regr_slope(CAST(life AS DOUBLE), year), 6) AS yearly_trend
FROM panel WHERE life > 0 GROUP BY {fold('country')} HAVING count(*) > 1"""

# Every known value is looked up among the other rows of its country, one by one.
_HALF_EVEN = "(CASE WHEN abs(x * 10 - floor(x * 10) - 0.5) < 1e-7 THEN 2 * round(x * 5) ELSE round(x * 10) END / 10)"
LIFE_FILL_ACCURACY_SQL = f"""
WITH {LIFE_CLEAN_CTE},
given AS (SELECT {fold('country')} AS c, year, status, TRY_CAST(life_expectancy AS DECIMAL(30,4)) AS v FROM keyed),
hidden_status AS (
  SELECT g.status, bool_or({fold('o.status')} = 'developing') AS developing, bool_or({fold('o.status')} = 'developed') AS developed
  FROM given g LEFT JOIN given o ON o.c = g.c AND o.year <> g.year WHERE g.status IN ('Developing', 'Developed') GROUP BY g.c, g.year, g.status),
filled_status AS (SELECT status, CASE WHEN developing THEN 'Developing' WHEN developed THEN 'Developed' END AS f FROM hidden_status),
near AS (
  SELECT CAST(g.v AS DOUBLE) AS v, CAST(p.v + n.v AS DOUBLE) / 2 AS x
  FROM given g LEFT JOIN given p ON p.c = g.c AND p.year = g.year - 1 LEFT JOIN given n ON n.c = g.c AND n.year = g.year + 1 WHERE g.v > 0),
bounds AS (
  SELECT g.c, g.year, g.v, max(o.year) FILTER (WHERE o.year < g.year) AS a, min(o.year) FILTER (WHERE o.year > g.year) AS b
  FROM given g LEFT JOIN given o ON o.c = g.c AND o.v IS NOT NULL WHERE g.v > 0 GROUP BY g.c, g.year, g.v),
line AS (
  SELECT CAST(g.v AS DOUBLE) AS v, CAST(p.v AS DOUBLE) + CAST(n.v - p.v AS DOUBLE) * (g.year - g.a) / (g.b - g.a) AS x
  FROM bounds g LEFT JOIN given p ON p.c = g.c AND p.year = g.a LEFT JOIN given n ON n.c = g.c AND n.year = g.b),
guesses AS (
  SELECT 'life_neighbours' AS rule, v, {_HALF_EVEN} AS f FROM near UNION ALL SELECT 'life_linear', v, {_HALF_EVEN} FROM line)
SELECT 'status' AS rule, count(*) AS tested, count(f) AS filled, count(*) FILTER (WHERE f = status) AS correct, NULL::DOUBLE AS mean_error FROM filled_status
UNION ALL
SELECT r.rule, count(v), count(f), count(*) FILTER (WHERE abs(f - v) < 1e-7), avg(abs(f - v))
FROM (VALUES ('life_neighbours'), ('life_linear')) r(rule) LEFT JOIN guesses USING (rule) GROUP BY r.rule"""
