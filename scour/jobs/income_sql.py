"""What the household income jobs return, as SQL (DuckDB dialect) over the raw tables under their names."""

from __future__ import annotations

from scour.jobs.sql_text import fold, rounded_mean

INCOME_CLEAN_CTE = f"""
clean AS (
  SELECT row_id, id, state_code,
    CASE WHEN {fold('state_name')} = 'georia' THEN 'Georgia'
         WHEN {fold('state_name')} = 'alabama' THEN 'Alabama' ELSE state_name END AS state_name,
    state_ab, county, city,
    CASE WHEN {fold('county')} = 'autauga county' AND {fold('city')} = 'vinemont' THEN 'Autaugaville'
         ELSE place END AS place,
    CASE WHEN {fold('type')} = 'boroughs' THEN 'Borough' ELSE type END AS type,
    "primary", zip_code, area_code, aland, awater, lat, lon
  FROM (
    SELECT * FROM household_income WHERE id IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_id) AS rn
      FROM household_income WHERE id IS NOT NULL) WHERE rn = 1
  )
)"""

INCOME_DETAIL_CTE = f"""{INCOME_CLEAN_CTE},
detail AS (
  SELECT c.*, s.state_name AS stats_state_name, s.mean, s.median, s.stdev, s.sum_w
  FROM clean c JOIN income_statistics s ON c.id = s.id WHERE s.mean <> 0
)"""

INCOME_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS count FROM household_income
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

STATS_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS count FROM income_statistics
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

INCOME_SURPLUS_ROWS_SQL = """
SELECT row_id, id, row_num FROM (
  SELECT row_id, id, CAST(row_number() OVER (PARTITION BY id ORDER BY row_id) AS INTEGER) AS row_num
  FROM household_income WHERE id IS NOT NULL) WHERE row_num > 1"""

INCOME_BLANK_CITIES_SQL = "SELECT * FROM household_income WHERE city = ''"

INCOME_MISSING_AREA_SQL = """
SELECT row_id, aland, awater FROM household_income
WHERE coalesce(aland, 0) = 0 AND coalesce(awater, 0) = 0"""

STATE_NAME_VALUES_SQL = "SELECT DISTINCT state_name FROM household_income"

INCOME_TYPE_COUNTS_SQL = """
SELECT type, count(type) AS count_type FROM household_income GROUP BY type ORDER BY type NULLS FIRST"""

INCOME_STATS_ORPHANS_SQL = """
WITH h AS (SELECT DISTINCT id FROM household_income WHERE id IS NOT NULL),
     s AS (SELECT DISTINCT id FROM income_statistics WHERE id IS NOT NULL)
SELECT id, 'household_only' AS side FROM h WHERE id NOT IN (SELECT id FROM s)
UNION ALL
SELECT id, 'statistics_only' AS side FROM s WHERE id NOT IN (SELECT id FROM h)"""

INCOME_CLEAN_SQL = f"WITH {INCOME_CLEAN_CTE} SELECT * FROM clean"

TOP_STATES_BY_LAND_SQL = f"""
WITH {INCOME_CLEAN_CTE}
SELECT min(state_name) AS state_name, CAST(sum(aland) AS BIGINT) AS sum_aland, CAST(sum(awater) AS BIGINT) AS sum_awater
FROM clean GROUP BY {fold('state_name')}
ORDER BY sum_aland DESC NULLS LAST, state_name ASC NULLS FIRST LIMIT 10"""

TOP_STATES_BY_WATER_SQL = f"""
WITH {INCOME_CLEAN_CTE}
SELECT min(state_name) AS state_name, CAST(sum(aland) AS BIGINT) AS sum_aland, CAST(sum(awater) AS BIGINT) AS sum_awater
FROM clean GROUP BY {fold('state_name')}
ORDER BY sum_awater DESC NULLS LAST, state_name ASC NULLS FIRST LIMIT 10"""

INCOME_DETAIL_SQL = f"WITH {INCOME_DETAIL_CTE} SELECT * FROM detail"

LOWEST_INCOME_STATES_SQL = f"""
WITH {INCOME_DETAIL_CTE}
SELECT min(state_name) AS state_name, {rounded_mean('mean', 2)} AS avg_mean, {rounded_mean('median', 2)} AS avg_median
FROM detail GROUP BY {fold('state_name')}
ORDER BY avg_mean ASC NULLS LAST, state_name ASC NULLS FIRST LIMIT 5"""

HIGHEST_INCOME_STATES_SQL = f"""
WITH {INCOME_DETAIL_CTE}
SELECT min(state_name) AS state_name, {rounded_mean('mean', 2)} AS avg_mean, {rounded_mean('median', 2)} AS avg_median
FROM detail GROUP BY {fold('state_name')}
ORDER BY avg_mean DESC NULLS LAST, state_name ASC NULLS FIRST LIMIT 10"""

INCOME_BY_TYPE_SQL = f"""
WITH {INCOME_DETAIL_CTE}
SELECT min(type) AS type, count(type) AS count_type, {rounded_mean('mean', 2)} AS avg_mean, {rounded_mean('median', 2)} AS avg_median
FROM detail GROUP BY {fold('type')} HAVING count(type) > 100
ORDER BY avg_mean DESC NULLS LAST, type ASC NULLS FIRST"""

INCOME_BY_CITY_SQL = f"""
WITH {INCOME_CLEAN_CTE}
SELECT min(c.state_name) AS state_name, min(c.city) AS city,
       {rounded_mean('s.mean', 1)} AS avg_mean, {rounded_mean('s.median', 1)} AS avg_median
FROM clean c JOIN income_statistics s ON c.id = s.id
GROUP BY {fold('c.state_name')}, {fold('c.city')}
ORDER BY avg_mean DESC NULLS LAST, state_name ASC NULLS FIRST, city ASC NULLS FIRST"""

APPROX_CITIES_PER_STATE_SQL = f"""
SELECT min(state_name) AS state_name, count(*) AS rows, count(DISTINCT city) AS approx_cities
FROM household_income GROUP BY {fold('state_name')}"""

STATE_SPELLING_VARIANTS_SQL = f"""
SELECT min(state_name) AS state_key, list_sort(list(DISTINCT state_name)) AS spellings, count(*) AS rows
FROM household_income WHERE state_name IS NOT NULL
GROUP BY {fold('state_name')} HAVING count(DISTINCT state_name) > 1"""

_PROFILE_TEXT = ["state_name", "state_ab", "county", "city", "place", "type", "primary"]

_PROFILE_COLUMNS = [
    "row_id", "id", "state_code", "state_name", "state_ab", "county", "city", "place", "type", "primary",
    "zip_code", "area_code", "aland", "awater", "lat", "lon",
]


def _profile_sql() -> str:
    parts = []
    for c in _PROFILE_COLUMNS:
        q = f'"{c}"'
        blanks = f"count(*) FILTER (WHERE {q} = '')" if c in _PROFILE_TEXT else "0"
        zeros = "0" if c in _PROFILE_TEXT else f"count(*) FILTER (WHERE {q} = 0)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({q}) AS nulls, "
            f"CAST({blanks} AS BIGINT) AS blanks, CAST({zeros} AS BIGINT) AS zeros, "
            f"count(DISTINCT {q}) AS distinct_values FROM household_income"
        )
    return " UNION ALL ".join(parts)


INCOME_COLUMN_PROFILE_SQL = _profile_sql()

INCOME_CLEAN_CHANGES_SQL = f"""
WITH {INCOME_CLEAN_CTE}, pairs AS (
  SELECT c.state_name AS new_state, r.state_name AS old_state, c.place AS new_place, r.place AS old_place,
         c.type AS new_type, r.type AS old_type
  FROM clean c JOIN household_income r USING (row_id))
SELECT 'duplicate_removed' AS rule, (SELECT count(*) FROM household_income) - (SELECT count(*) FROM clean) AS rows
UNION ALL SELECT 'state_georia', count(*) FROM pairs WHERE new_state = 'Georgia' AND old_state IS DISTINCT FROM 'Georgia'
UNION ALL SELECT 'state_alabama', count(*) FROM pairs WHERE new_state = 'Alabama' AND old_state IS DISTINCT FROM 'Alabama'
UNION ALL SELECT 'place_autaugaville', count(*) FROM pairs WHERE new_place IS DISTINCT FROM old_place
UNION ALL SELECT 'type_borough', count(*) FROM pairs WHERE new_type IS DISTINCT FROM old_type"""

_ROLLUP_MEASURES = """count(*) AS rows, sum(sum_w) AS weight, sum(sum_w * mean) / sum(sum_w) AS weighted_mean,
  sqrt(greatest(sum(sum_w * (1.0 * stdev * stdev + pow(mean - m, 2))) / sum(sum_w) - pow(sum(sum_w * (mean - m)) / sum(sum_w), 2), 0)) AS weighted_stdev"""


def _rollup_level(level: str, grouped: list[str], shown: list[str]) -> str:
    """``m`` is the group's mean, so that the squares stay small."""
    by = f"PARTITION BY {', '.join(grouped)}" if grouped else ""
    return f"""SELECT '{level}' AS level, {', '.join(shown)}, {_ROLLUP_MEASURES}
FROM (SELECT *, sum(sum_w * mean) OVER ({by}) / sum(sum_w) OVER ({by}) AS m FROM weighted) {'GROUP BY ' + ', '.join(grouped) if grouped else 'HAVING count(*) > 0'}"""


_COUNTY, _CITY = fold("county"), fold("city")
WEIGHTED_INCOME_ROLLUP_SQL = f"""
WITH {INCOME_DETAIL_CTE},
weighted AS (
  SELECT *, min(county) OVER (PARTITION BY state_code, {_COUNTY}) AS county_name,
    min(city) OVER (PARTITION BY state_code, {_COUNTY}, {_CITY}) AS city_name
  FROM detail WHERE stdev IS NOT NULL AND sum_w > 0)
{_rollup_level('nation', [], ['NULL AS state_code', 'NULL AS county', 'NULL AS city'])}
UNION ALL {_rollup_level('state', ['state_code'], ['state_code', 'NULL', 'NULL'])}
UNION ALL {_rollup_level('county', ['state_code', _COUNTY], ['state_code', 'min(county_name)', 'NULL'])}
UNION ALL {_rollup_level('city', ['state_code', _COUNTY, _CITY], ['state_code', 'min(county_name)', 'min(city_name)'])}"""

INCOME_NEAREST_ESTIMATES_SQL = f"""
WITH {INCOME_DETAIL_CTE},
donors AS (SELECT row_id, any_value(lat) AS lat, any_value(lon) AS lon, avg(mean) AS income FROM detail GROUP BY row_id),
lacking AS (SELECT * FROM clean WHERE row_id NOT IN (SELECT row_id FROM donors)),
met AS (
  SELECT l.row_id, d.row_id AS donor, d.income,
    2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(d.lat - l.lat) / 2), 2)
      + cos(radians(l.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - l.lon) / 2), 2)))) AS km
  FROM lacking l JOIN donors d ON l.lat IS NOT NULL AND l.lon IS NOT NULL AND d.lat IS NOT NULL AND d.lon IS NOT NULL),
best AS (SELECT row_id, min((round(km, 9), donor, income, km)) AS b FROM met GROUP BY row_id)
SELECT l.row_id, l.id, b[2] AS donor_row_id, b[4] AS distance_km, b[3] AS estimated_mean FROM lacking l LEFT JOIN best USING (row_id)"""
