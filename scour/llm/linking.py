"""Groups of alike items from buckets, without comparing everything in a bucket.

Most members of a large group are copies of one original, each more like it than like the
other copies. The original shares more buckets, and larger ones, than any copy. So items are
compared with the representatives of their buckets, which are the items that meet most others,
and with those next to them in an order by likeness. That joins most of a large group, at a
cost that grows with the number of items. Only what is then still apart is compared item by item,
so no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.operators.components import connected_components


def count_hashes(rows: DataFrame, hashes: Callable[[pd.Series], np.ndarray], bits: int) -> np.ndarray:
    """How often the ``hashes`` of ``words`` occur, by their first ``bits`` bits; 255 stands for more.

    ``rows`` has the hashes of the ``words`` of each text. The counts take a byte each, however large the corpus."""
    size = min(1 << bits, 1 << 17)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            places, more = np.unique((hashes(batch["words"]) >> np.uint64(64 - bits)).astype(np.uint32), return_counts=True)
            counts[places] = np.minimum(counts[places] + more, 255)
        for part, some in enumerate(counts.reshape(-1, size)):
            if some.any():
                yield pd.DataFrame({"part": [part], "counts": [some.tobytes()]})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.uint16)
        for some in parts:
            for counts in some["counts"]:
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 255)
        yield pd.DataFrame({"part": [key[0]], "counts": [total.astype(np.uint8).tobytes()]})

    result = "part int, counts binary"
    out = np.zeros((1 << bits) // size * size, np.uint8).reshape(-1, size)
    for row in rows.select("words").mapInPandas(count, result).groupBy("part").applyInPandas(add, result).toLocalIterator():
        out[row.part] = np.frombuffer(row.counts, np.uint8)
    return out.reshape(-1)


def shared_keys(keys: DataFrame) -> DataFrame:
    """The ``keys`` (``bucket``, ``id``, ...) of buckets with several items, with ``size``, how many."""
    return keys.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where(F.col("size") > 1)


def with_weight(keys: DataFrame) -> DataFrame:
    """``keys`` with ``weight``: how many items each one meets, added up over its buckets."""
    return keys.withColumn("weight", F.sum("size").over(Window.partitionBy("id")))


def dealt(keys: DataFrame, most_rows: int) -> DataFrame:
    """``keys`` with ``_part``, which deals buckets of more than ``most_rows`` items evenly, whatever they are like."""
    parts = F.ceil(F.col("size") / most_rows)
    return keys.withColumn("_part", F.pmod(F.xxhash64("id"), parts))


def bucket_pairs(
    keys: DataFrame, window: int = 8, most_rows: int = 50_000, close: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of items that share a bucket.

    ``keys`` has one row per (``bucket``, ``id``) with ``sort``, a value that is close
    for items that are alike, ``size`` and ``weight``. In a bucket of up to ``window`` + 1 items, each is
    paired with each. In a larger one, each is paired with the ``window`` next ones in the
    order of ``sort``, which are those most like it, and with the item of most weight
    (ties: the largest id), which is the likely original of the others. The number of
    pairs thus grows with the number of items, not with the square of a bucket.
    ``close`` can rule pairs out by their two ``sort`` values.

    Buckets of more than ``most_rows`` items are dealt into parts, a task each.
    """
    spread = dealt(keys, most_rows)
    whole = Window.partitionBy("bucket", "_part")
    item = F.struct("id", "sort")
    others = F.array(
        F.max(F.struct("weight", "id", "sort")).over(whole).dropFields("weight"),
        *(F.lead(item, i).over(whole.orderBy("sort", "id")) for i in range(1, window + 1)),
    )
    met = spread.withColumn("_others", others).select("id", "sort", F.explode("_others").alias("_other")).where(F.col("_other.id") != F.col("id"))
    if close:
        met = met.where(close(F.col("sort"), F.col("_other.sort")))
    return (
        met.select("id", F.col("_other.id").alias("_other"))
        .select(F.least("id", "_other").alias("a"), F.greatest("id", "_other").alias("b"))
        .distinct()
    )


def crowded(keys: DataFrame, window: int = 8) -> DataFrame:
    """The ``keys`` of buckets in which ``bucket_pairs`` leaves pairs out."""
    return keys.where(F.col("size") > window + 1)


def _pairs(left: DataFrame, right: DataFrame, on: list[str], close: Callable[[Column, Column], Column], more: Column) -> DataFrame:
    """Distinct pairs of items of different groups that agree ``on`` the given columns."""
    left, right = (side.select(*on, *(F.col(c).alias(f"{c}_{s}") for c in ("id", "sort", "label"))) for side, s in ((left, "l"), (right, "r")))
    met = left.join(right, on).where((F.col("label_l") != F.col("label_r")) & close(F.col("sort_l"), F.col("sort_r")) & more)
    return met.select(F.least("id_l", "id_r").alias("a"), F.greatest("id_l", "id_r").alias("b")).distinct()


def hub_pairs(items: DataFrame, close: Callable[[Column, Column], Column], hubs: int = 8) -> DataFrame:
    """Pairs of each item with the hubs of its bucket: of the ``hubs`` groups with the weightiest
    items, that item. ``items`` has ``bucket``, ``id``, ``sort``, ``weight`` and ``label``."""
    best = items.groupBy("bucket", "label").agg(F.max(F.struct("weight", "id", "sort")).alias("hub"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("hub")))
    best = best.withColumn("_place", place).where(F.col("_place") <= hubs).select("bucket", "label", "hub.id", "hub.sort")
    return _pairs(items, best, ["bucket"], close, F.lit(True))


def remaining_pairs(items: DataFrame, close: Callable[[Column, Column], Column], most_rows: int = 2_000) -> DataFrame:
    """All pairs of items that share a bucket but no group. ``items`` is like that of ``hub_pairs``.

    One side of a bucket is dealt to a task per ``most_rows`` items, each of which reads the other side."""
    parts = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("size") / most_rows) - 1)
    return _pairs(dealt(items, most_rows), items.withColumn("_part", F.explode(parts)), ["bucket", "_part"], close, F.col("id_l") < F.col("id_r"))


def linked_groups(
    keys: DataFrame, pairs: DataFrame, linked: Callable[[DataFrame], DataFrame], close: Callable[[Column, Column], Column], few: int = 64
) -> DataFrame:
    """``node`` and ``label`` of all items that are linked to others, directly or not.

    ``pairs`` come from ``bucket_pairs``, ``keys`` are the ``crowded`` ones, and ``linked`` returns
    those of some pairs that are links. In buckets of more than ``few`` items with several groups, all items then meet the
    weightiest item of several groups, as long as that joins any. In the end the items of groups that are still apart all meet.
    """

    def apart(keys: DataFrame) -> DataFrame:
        items = keys.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
        mixed = items.groupBy("bucket").agg(F.min("label").alias("_a"), F.max("label").alias("_b")).where("_a != _b")
        return items.join(mixed.select("bucket"), "bucket", "left_semi")

    def joined(found: DataFrame) -> DataFrame:
        # a group needs no more than the tie of each item to its label
        ties = labels.select(F.col("node").alias("a"), F.col("label").alias("b")).where("a != b")
        return connected_components(ties.union(found)).checkpoint()

    labels = connected_components(linked(pairs)).checkpoint()
    large = keys.where(F.col("size") > few)
    while True:
        items = apart(large).checkpoint()
        large = items.drop("label")  # the others are settled for good
        found = linked(hub_pairs(items, close)).checkpoint()
        if found.isEmpty():
            return joined(linked(remaining_pairs(apart(keys), close)))
        labels = joined(found)
