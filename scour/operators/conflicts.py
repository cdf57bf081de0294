"""Copies of one key whose other columns disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.functions.text import folded
from scour.operators._util import any_null


def conflicting_copies(df: DataFrame, keys: list[str], fold: tuple[str, ...] = (), ignore: tuple[str, ...] = ()) -> DataFrame:
    """One row per key and column in which its copies differ: ``key_text``, ``column_name``, ``copies``, ``distinct_values``.

    Keys in ``fold`` compare ignoring case and accents and show their smallest spelling; all
    other text compares exactly, and NULL is a value of its own. Keys with a NULL part are never copies.

    Equal rows are counted first, wherever they are, so a key with very many copies is no
    single task's work, and only keys with different contents are looked at by column.
    """
    compared = [c for c in df.columns if c not in (*keys, *ignore)]
    rows = df.where(~any_null(keys)).groupBy(*keys, *compared).agg(F.count("*").alias("_copies"))
    rows = rows.withColumns({f"_key_{k}": folded(k) if k in fold else F.col(k) for k in keys})
    by = [f"_key_{k}" for k in keys]
    several = rows.groupBy(*by).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(*by)
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in compared))
    spelled = [F.min(k).alias(k) for k in keys]
    long = rows.join(several, by, "left_semi").select(*by, *keys, "_copies", F.explode(values).alias("_v"))
    counted = long.groupBy(*by, "_v.column_name", "_v.value").agg(F.sum("_copies").alias("_copies"), *spelled)
    per_column = counted.groupBy(*by, "column_name").agg(
        F.sum("_copies").cast("bigint").alias("copies"), F.count("*").alias("distinct_values"), *spelled
    )
    key_text = F.concat_ws("|", *(F.col(k).cast("string") for k in keys)).alias("key_text")
    return per_column.where("distinct_values > 1").select(key_text, "column_name", "copies", "distinct_values")
