"""Laws of the weighted rollup and of the accuracy of filled values, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from scour.plans.income import weighted_income_rollup
from scour.plans.life import LIFE_COLUMNS, clean_life, life_fill_accuracy


def test_each_level_adds_up_exactly_and_equal_rows_have_no_spread(spark):
    rows = [(s, c, t, m, d, w) for s in (1, 2) for c in ("Kent", "KENT", None, "") for t in ("A", "á", None) for m, d, w in ((10**6, 0, 0.1), (10**6, 0, 0.2), (10**6, 0, 12345.678901))]
    rows += [(3, "x", "y", 50_000, 10, 2.0), (3, "x", "z", 70_000, 10, 2.0), (3, "x", "z", 1, None, 5.0), (3, "x", "z", 1, 1, 0.0)]
    detail = spark.createDataFrame(rows, "state_code int, county string, city string, mean long, stdev long, sum_w double")
    got = weighted_income_rollup(detail).collect()
    level = lambda name: [r for r in got if r.level == name]
    for lower, upper, keys in (("city", "county", 2), ("county", "state", 1), ("state", "nation", 0)):
        for up in level(upper):
            below = [r for r in level(lower) if tuple(r)[1 : 1 + keys] == tuple(up)[1 : 1 + keys]]
            assert sum(r.rows for r in below) == up.rows
            assert round(sum(round(r.weight * 10**6) for r in below)) == round(up.weight * 10**6)
    assert {(r.county, r.city) for r in level("city") if r.state_code == 1} == {(c, t) for c in ("KENT", None, "") for t in ("A", None)}
    assert all(r.weighted_stdev == 0 and r.weighted_mean == 10**6 for r in level("city") if r.state_code == 1)
    [third] = [r for r in level("state") if r.state_code == 3]
    assert (third.rows, third.weighted_mean) == (2, 60_000) and third.weighted_stdev == pytest.approx((10**8 + 100) ** 0.5)


def test_fill_accuracy_equals_hiding_each_value(spark):
    rows = [("A", 2010 + i, s, v) for i, (s, v) in enumerate([("Developing", "70.1"), ("", "70.4"), ("Developed", ""), ("Developing", "71"), ("x", "0"), ("", "72.0")])]
    rows += [("B", 2010, "Developed", "80"), ("B", 2011, "", "81"), ("B", 2012, "", "82"), ("C", 2010, "Developed", "n/a"), ("c", 2011, "Developed", "60")]
    table = [tuple({"row_id": i, "country": c, "year": y, "status": s, "life_expectancy": v}.get(n) for n in LIFE_COLUMNS) for i, (c, y, s, v) in enumerate(rows)]
    types = ["long", "string", "int", "string", "string", *["int"] * 3, "double", "int", "double"]
    raw = spark.createDataFrame(table, ", ".join(f"{n} {t}" for n, t in zip(LIFE_COLUMNS, types, strict=True)))
    got = {r.rule: tuple(r)[1:] for r in life_fill_accuracy(raw).collect()}
    tested = {"status": [], "life_neighbours": []}
    for i, (_, _, status, life) in enumerate(rows):
        for rule, column, value, known in (("status", "status", status, status in ("Developing", "Developed")), ("life_neighbours", "life_expectancy", life, life[:1] in "6789" and life != "")):
            if known:
                hidden = raw.withColumn(column, F.when(F.col("row_id") == i, "").otherwise(F.col(column)))
                tested[rule].append((value, clean_life(hidden).where(F.col("row_id") == i).first()[column]))
    for rule, pairs in tested.items():
        equal = (lambda a, b: a == b) if rule == "status" else (lambda a, b: float(a) == float(b))
        filled = [(a, b) for a, b in pairs if b != ""]
        assert got[rule][:3] == (len(pairs), len(filled), sum(equal(a, b) for a, b in filled))
    assert life_fill_accuracy(raw.limit(0)).count() == 3
