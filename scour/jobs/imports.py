"""Import of all source tables from their CSV exports, with a report per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.sources import tables
from scour.sources.csv import ingest_csv
from scour.sources.sinks import create_table, replace_contents, scratch_path, stage_query

#: Declared columns of the source tables.
SOURCE_TABLES = {
    tables.HOUSEHOLD_INCOME: (
        "row_id bigint, id bigint, state_code int, state_name string, state_ab string, county string, city string, place string, "
        "type string, primary string, zip_code int, area_code int, aland bigint, awater bigint, lat double, lon double"
    ),
    tables.INCOME_STATISTICS: "id bigint, state_name string, mean bigint, median bigint, stdev bigint, sum_w double",
    tables.LIFE_EXPECTANCY: (
        "row_id bigint, country string, year int, status string, life_expectancy string, adult_mortality int, "
        "infant_deaths int, under_five_deaths int, bmi double, gdp int, schooling double"
    ),
    tables.GOLF_COURSES: "course string, hole int, par int, length int, tee string",
    tables.GOLF_ROUNDS: "course string, date string, hole int, score int, fairway_hit string, gir string, putts int",
}
REJECTS = "line string, file string"


def import_report(name: str, loaded: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row: the records read, loaded and rejected, and the nulls and blanks in what was loaded."""
    added = lambda hits: reduce(lambda a, b: a + b, (F.when(h, 1).otherwise(0) for h in hits), F.lit(0))
    texts = [f.name for f in loaded.schema if isinstance(f.dataType, T.StringType)]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    counts = loaded.agg(
        F.count("*").alias("loaded"),
        total(added(F.col(c).isNull() for c in loaded.columns)).alias("nulls"),
        total(added(F.col(c) == "" for c in texts)).alias("blanks"),
    )
    both = counts.withColumn("rejected", F.lit(rejects.count()))
    return both.select(
        F.lit(name).alias("table_name"), (F.col("loaded") + F.col("rejected")).alias("records"), "loaded", "rejected", "nulls", "blanks"
    )


def import_table(spark: SparkSession, name: str, csv_path: str, tables_dir: str, quarantine_dir: str) -> DataFrame:
    """Replace one source table, and what is in quarantine for it, by what its CSV files hold."""
    schema = T.StructType.fromDDL(SOURCE_TABLES[name])
    rows, rejects = ingest_csv(spark, csv_path, schema, scratch_path(spark, f"{name}-csv"))
    written = []
    for staged, declared, folder in ((rows, schema, tables_dir), (rejects, REJECTS, quarantine_dir)):
        path = tables.table_path(folder, name)
        create_table(spark, path, declared)
        staged = stage_query(staged, f"imported_{name}")
        written.append(replace_contents(staged, path))  # ingest_csv has stored the rows, apart from the table
        spark.catalog.dropTempView(f"imported_{name}")
    return import_report(name, *written)


def import_source_tables(spark: SparkSession, csv_dir: str, tables_dir: str, quarantine_dir: str) -> DataFrame:
    """Import every source table from ``<csv_dir>/<name>``; rejected records go to quarantine with their text."""
    reports = [import_table(spark, name, f"{csv_dir}/{name}", tables_dir, quarantine_dir) for name in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, reports)
