"""What the audits over several tables return, as SQL (DuckDB dialect) over the raw tables under their names."""

from __future__ import annotations

from scour.jobs.golf_sql import ROUNDS_PARSED
from scour.jobs.sql_text import fold


def _conflicts(table: str, source: str, keys: list[str], grouped: list[str], columns: list[str]) -> str:
    """Each column counted on its own, over rows whose key is complete."""
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    text = " || '|' || ".join(f"CAST(min({k}) AS VARCHAR)" for k in keys)
    parts = [
        f"""SELECT '{table}' AS table_name, {text} AS key_text, '{c}' AS column_name, count(*) AS copies,
  count(DISTINCT "{c}") + max(("{c}" IS NULL)::INT) AS distinct_values
FROM {source} WHERE {complete} GROUP BY {', '.join(grouped)} HAVING count(DISTINCT "{c}") + max(("{c}" IS NULL)::INT) > 1"""
        for c in columns
    ]
    return " UNION ALL ".join(parts)


DUPLICATE_CONFLICTS_SQL = " UNION ALL ".join(
    [
        _conflicts(
            "household_income", "household_income", ["id"], ["id"],
            ["state_code", "state_name", "state_ab", "county", "city", "place", "type", "primary", "zip_code", "area_code", "aland", "awater", "lat", "lon"],
        ),
        _conflicts(
            "life_expectancy", "life_expectancy", ["country", "year"], [fold("country"), "year"],
            ["status", "life_expectancy", "adult_mortality", "infant_deaths", "under_five_deaths", "bmi", "gdp", "schooling"],
        ),
        _conflicts(
            "golf_rounds", f"(SELECT * REPLACE ({ROUNDS_PARSED} AS date) FROM golf_rounds)", ["course", "hole", "date"],
            [fold("course"), "hole", "date"], ["score", "fairway_hit", "gir", "putts"],
        ),
    ]
)
