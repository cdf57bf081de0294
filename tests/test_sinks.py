"""Table sinks: create if missing, stamped loads, staged results, replace via staging."""

import tempfile

from pyspark.sql import functions as F

from scour.sources import sinks
from helpers import same_bag


def test_create_table_if_missing(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    first = sinks.create_table(spark, path, "a int, b string")
    assert first.count() == 0 and first.columns == ["a", "b"]
    spark.createDataFrame([(1, "x")], "a int, b string").write.mode("append").parquet(path)
    again = sinks.create_table(spark, path, "a int, b string")
    assert again.count() == 1


def test_append_stamped_replaces_its_own_load(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    rows = spark.createDataFrame([(1,), (2,)], "a int")
    sinks.append_stamped(rows, path, "2026-01-01T00:00:00Z")
    sinks.append_stamped(rows, path, "2026-01-01T00:02:00Z")
    sinks.append_stamped(rows, path, "2026-01-01T00:02:00Z")
    out = spark.read.parquet(path)
    assert out.count() == 4
    assert out.select("time_stamp").distinct().count() == 2


def test_replace_contents_may_read_its_target(spark):
    base = tempfile.mkdtemp(prefix="sink-")
    spark.createDataFrame([(1,), (1,), (2,)], "a int").write.parquet(f"{base}/t")
    current = spark.read.parquet(f"{base}/t")
    out = sinks.replace_contents(current.distinct(), f"{base}/t", f"{base}/staging")
    assert sorted(r.a for r in out.collect()) == [1, 2]


def test_stage_query_materialized(spark):
    df = spark.range(5).withColumn("b", F.col("id") * 2)
    staged = sinks.stage_query(df, "staged_numbers", materialize=True)
    assert same_bag(spark.table("staged_numbers").collect(), staged.collect())
    spark.catalog.dropTempView("staged_numbers")
