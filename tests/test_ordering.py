"""Sliding aggregates over one order of all rows, whatever its ranges and blocks."""

import random

import pytest
from pyspark.sql import functions as F

from scour.operators.ordering import sliding, with_place


@pytest.mark.parametrize("block_rows", [3, 7, 1000])
def test_sliding_equals_a_plain_loop(spark, block_rows):
    r = random.Random(block_rows)
    rows = [(r.choice([None, 1, 2, 2, 2, 3]), i, r.randint(-5, 5)) for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b int, v int").repartition(5)
    got = {x.b: x.s for x in sliding(df, ["a", "b"], 10, {"s": F.sum("v")}, block_rows).collect()}
    in_order = sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert got == {x[1]: sum(y[2] for y in in_order[max(0, i - 9) : i + 1]) for i, x in enumerate(in_order)}
    places = {x.b: x._place for x in with_place(df, ["a", "b"]).collect()}
    assert places == {x[1]: i for i, x in enumerate(in_order)}


def test_no_rows(spark):
    assert sliding(spark.createDataFrame([], "a int"), ["a"], 3, {"n": F.count("*")}).collect() == []
