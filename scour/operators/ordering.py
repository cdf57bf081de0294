"""Running over one sequence of all rows without one task that sorts them all.

The rows are dealt into ranges of the order, whose sizes tell the place of each row in the
whole sequence. Places are then cut into blocks of equal size, and each block also gets the
last rows before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.sources.sinks import stored

BLOCK_ROWS = 100_000


def with_place(df: DataFrame, order: list[str], name: str = "_place") -> DataFrame:
    """``df`` with each row's place, from 0, in the ascending order of some columns (NULL first)."""
    # the ranges are written down, as a later run could draw their borders elsewhere
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    starts, total = [], 0
    for r in sorted(ranges.groupBy("_range").count().collect()):
        starts.append((r["_range"], total))
        total += r["count"]
    starts = df.sparkSession.createDataFrame(starts, "_range int, _start bigint")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranges.withColumn(name, within).join(starts, "_range").withColumn(name, F.col("_start") + F.col(name)).drop("_range", "_start")


def sliding(df: DataFrame, order: list[str], n: int, aggregates: dict[str, Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with aggregates over each row and the ``n`` - 1 rows before it in the order of some columns.

    ``order`` must tell rows apart for a repeatable result."""
    placed = with_place(df, order)
    own = F.floor(F.col("_place") / block_rows)
    last_needed = F.floor((F.col("_place") + n - 1) / block_rows)
    dealt = placed.withColumns({"_own": own, "_block": F.explode(F.sequence(own, last_needed))})
    latest = Window.partitionBy("_block").orderBy("_place").rowsBetween(1 - n, 0)
    out = dealt.withColumns({name: a.over(latest) for name, a in aggregates.items()})
    return out.where(F.col("_block") == F.col("_own")).drop("_place", "_own", "_block")
