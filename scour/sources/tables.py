"""Named Parquet tables under one folder, ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOUSEHOLD_INCOME = "household_income"
INCOME_STATISTICS = "income_statistics"
LIFE_EXPECTANCY = "life_expectancy"
GOLF_COURSES = "golf_courses"
GOLF_ROUNDS = "golf_rounds"
ROUND_ARRIVALS = "round_arrivals"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``SELECT *`` from a table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)
