"""Audits that span several source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.operators.conflicts import conflicting_copies
from scour.plans.golf import with_parsed_date
from scour.sources.tables import Tables


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated locations, country-years and golf holes whose copies disagree, column by column."""
    t = Tables(spark, root)
    conflicts = {
        "household_income": conflicting_copies(t.household_income, ["id"], ignore=("row_id",)),
        "life_expectancy": conflicting_copies(t.life_expectancy, ["country", "year"], fold=("country",), ignore=("row_id",)),
        "golf_rounds": conflicting_copies(with_parsed_date(t.golf_rounds, "date"), ["course", "hole", "date"], fold=("course",)),
    }
    parts = [found.select(F.lit(name).alias("table_name"), "*") for name, found in conflicts.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
