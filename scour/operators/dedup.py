"""Deterministic duplicate removal.

A database that deletes "all but one" copy keeps an arbitrary survivor. Here the
survivor is always the first row under an explicit order -- the lowest row id, or, in a
table without ids, the smallest row comparing every column -- so reruns and other
engines agree. Rows with a NULL key part are never merged with one another: each is
kept, as an equality join or ``IN`` test would never match them.

``keep_first`` is a ``row_number() = 1`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one row per key,
so a key repeated millions of times costs no more than a unique one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.functions.text import folded
from scour.operators._util import any_null
from scour.sources.sinks import stored


def _key_cols(keys, fold) -> list[Column]:
    return [folded(k) if k in fold else F.col(k) for k in keys]


def keep_first(df: DataFrame, keys, order, fold=(), keep_null_keys: bool = True) -> DataFrame:
    """One row per key: the first under ``order``. Rows with a NULL key part all stay.

    ``keys`` are column names; those in ``fold`` compare ignoring case and accents.
    ``order`` is a list of sort Columns and must make the survivor unique.

    The keyed rows go through the window, whose output is hash-partitioned on the key.
    Rows with a NULL key part are read by a second, filtered scan (``IS NULL`` is pushed
    into the Parquet reader, which skips row groups without NULLs) and appended.

    With ``keep_null_keys=False`` only the keyed rows are returned, still partitioned
    on the key: the right input for an equi-join on it, which NULL keys never match, as
    the join then needs no second shuffle of this side.
    """
    rn = "_scour_rn"
    w = Window.partitionBy(*_key_cols(keys, fold)).orderBy(*order)
    keyed = df.where(~any_null(keys))
    first = keyed.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
    if not keep_null_keys:
        return first
    return first.unionByName(df.where(any_null(keys)))


def keep_first_of_few(df: DataFrame, keys, order) -> DataFrame:
    """What :func:`keep_first` returns, for tables in which few keys repeat.

    Only the keys of all rows are shuffled, to find those that repeat. All other rows stay where they
    are, so this moves a fraction of what ``keep_first`` does; its result is not partitioned on the key.
    """
    counts = df.where(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    repeated = stored(counts.where(F.col("_n") > 1).select(*keys), "repeated-keys")
    return df.join(repeated, keys, "left_anti").unionByName(keep_first(df.join(repeated, keys, "left_semi"), keys, order)).select(df.columns)


def number_within_key(
    df: DataFrame,
    keys,
    order_col: str,
    fold=(),
    name: str = "row_num",
    hot_rows: int = 1_000_000,
) -> DataFrame:
    """Rows with a non-NULL key, numbered 1, 2, ... within their key by ``order_col``.

    ``order_col`` is a numeric column, unique within a key (a row id). A plain window
    would put every row of a key into one task, so a key holding a large share of the
    table would stall the job. Keys with more than ``hot_rows`` rows are therefore split
    into ranges of ``order_col`` of about ``hot_rows`` rows each; every range is numbered
    by its own window task, and the rows of the earlier ranges of the key are added from
    per-range counts. The per-key statistics come from one aggregate combined map-side.
    """
    key_cols = _key_cols(keys, fold)
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.where(~any_null(keys)).withColumns({n: c for n, c in zip(key_names, key_cols)})
    o = F.col(order_col)
    stats = keyed.groupBy(*key_names).agg(
        F.count(F.lit(1)).alias("_n"), F.min(o).alias("_lo"), F.max(o).alias("_hi")
    )
    hot = stats.where(F.col("_n") > hot_rows).select(
        *key_names,
        "_lo",
        F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / F.lit(hot_rows))).cast("long").alias("_width"),
    )
    if hot.isEmpty():
        w = Window.partitionBy(*key_names).orderBy(o.asc())
        return keyed.withColumn(name, F.row_number().over(w)).drop(*key_names)
    tagged = keyed.join(hot, key_names, "left").withColumn(
        "_bucket", F.coalesce(F.floor((o - F.col("_lo")) / F.col("_width")), F.lit(0)).cast("long")
    ).drop("_lo", "_width")
    w = Window.partitionBy(*key_names, "_bucket").orderBy(o.asc())
    numbered = tagged.withColumn("_local", F.row_number().over(w))
    per_bucket = tagged.join(hot.select(*key_names), key_names, "left_semi").groupBy(*key_names, "_bucket").agg(
        F.count(F.lit(1)).alias("_c")
    )
    before = Window.partitionBy(*key_names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*key_names, "_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(offsets, [*key_names, "_bucket"], "left")
    row_num = (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    return out.withColumn(name, row_num).drop("_local", "_offset", "_bucket", *key_names)


def surplus_rows(df: DataFrame, keys, order_col: str, fold=(), name: str = "row_num", **split) -> DataFrame:
    """The rows :func:`keep_first` removes, with their position within their key."""
    numbered = number_within_key(df, keys, order_col, fold, name, **split)
    return numbered.where(F.col(name) > 1)


def all_columns_order(df: DataFrame, cols=None) -> list[Column]:
    """Sort order over every column (nulls first, text by code point): a total order."""
    return [F.col(c).asc_nulls_first() for c in (cols or df.columns)]
