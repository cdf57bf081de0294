import math

import duckdb

OWN_TABLES = [
    "household_income", "income_statistics", "life_expectancy", "golf_courses", "golf_rounds", "round_arrivals",
]


def duck(tables_dir):
    con = duckdb.connect()
    for t in OWN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(values):
    return [tuple(norm(x) for x in r) for r in values]


def same_bag(a, b):
    return sorted(rows(a), key=repr) == sorted(rows(b), key=repr)
