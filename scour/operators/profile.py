"""Column profile: nulls, blanks, zeros and distinct values of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def _distinct_text(field: T.StructField):
    """A text form of the value that is equal exactly when the values are equal."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, _FRACTIONAL):
        # -0.0 equals 0.0 and every NaN is one value, as in Spark's own distinct
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``rows``, ``nulls``, ``blanks``, ``zeros``, ``distinct_values``.

    Blanks (``''``) are counted for text columns only, zeros for numeric columns only;
    distinct values are exact and compare text by code point.

    The counts of nulls, blanks and zeros come from one aggregate over one scan. The
    distinct counts come from the table unpivoted to ``(column, value)`` pairs: one
    hash aggregate, combined map-side, on the pairs, then a count per column -- rather
    than one exact distinct aggregate per column, which Spark would expand into one copy
    of every row per column before the shuffle.
    """
    fields = list(df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(fields):
        c = F.col(f"`{field.name}`")
        aggs.append((F.count(F.lit(1)) - F.count(c)).alias(f"_n{i}"))
        is_text = isinstance(field.dataType, T.StringType)
        is_num = isinstance(field.dataType, _NUMERIC)
        aggs.append(F.sum(F.when(c == F.lit(""), 1).otherwise(0)).alias(f"_b{i}") if is_text else F.lit(0).alias(f"_b{i}"))
        aggs.append(F.sum(F.when(c == F.lit(0), 1).otherwise(0)).alias(f"_z{i}") if is_num else F.lit(0).alias(f"_z{i}"))
    one = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(field.name).alias("column_name"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"_n{i}").cast("bigint").alias("nulls"),
            F.col(f"_b{i}").cast("bigint").alias("blanks"),
            F.col(f"_z{i}").cast("bigint").alias("zeros"),
        )
        for i, field in enumerate(fields)
    ]
    counts = one.select(F.explode(F.array(*cells)).alias("p")).select("p.*")
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _distinct_text(f).alias("v")) for i, f in enumerate(fields)])).alias("x")
    ).select("x.i", "x.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = counts.join(distinct, "i", "left")
    return out.select(
        "column_name", "rows", "nulls", "blanks", "zeros",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )
