"""Every job that has reference SQL returns exactly what the SQL returns."""

import os

import pytest

from scour.jobs import audits, audits_sql, golf, golf_sql, income, income_sql, life, life_sql
from helpers import duck, rows, same_bag

#: Jobs whose rows come in a stated order.
ORDERED = {
    "income_type_counts", "top_states_by_land", "top_states_by_water", "lowest_income_states",
    "highest_income_states", "income_by_type", "income_by_city", "life_range_by_country", "life_by_year",
    "life_vs_bmi", "course_hole_fanout", "length_by_course", "length_by_par", "score_to_par", "score_by_par",
    "score_type_counts", "round_form",
}
APPROXIMATE = {"approx_cities_per_state"}

JOBS, REFERENCE_SQL = {}, {}
for jobs, sql in ((audits, audits_sql), (income, income_sql), (life, life_sql), (golf, golf_sql)):
    for constant, text in vars(sql).items():
        if constant.endswith("_SQL"):
            name = constant.removesuffix("_SQL").lower()
            JOBS[name], REFERENCE_SQL[name] = getattr(jobs, name), text

NAMES = sorted(REFERENCE_SQL.keys() - APPROXIMATE)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, size):
    tables = os.path.join(data_root, size)
    if not os.path.isdir(tables):
        pytest.skip(f"no {size} tables")
    got = JOBS[name](spark, tables).collect()
    expected = duck(tables).execute(REFERENCE_SQL[name]).fetchall()
    if name in ORDERED:
        assert rows(got) == rows(expected)
    else:
        assert same_bag(got, expected)
