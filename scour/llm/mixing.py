"""Mixing sources to target weights by hierarchical budgets.

A token budget is handed down a tree of levels, such as domain, language and source.
Siblings share their parent's budget by weight. What a node can't use, because it has
too few tokens, goes to its siblings first; only what all of them together can't use
reaches the parent's siblings. Each leaf then takes documents in a seeded random order,
epoch after epoch, until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.sources.sinks import shared_scratch

#: Names the weight that each value not named otherwise gets.
OTHERS = "*"
#: Up to this many leaves (a few MB) are broadcast; more are joined by shuffle.
BROADCAST_LEAVES = 50_000
#: The random order is cut into this many ranges, so that no task orders a whole leaf.
RANGES_BITS = 12


def token_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    table = F.create_map(*map(F.lit, chain.from_iterable((k, float(v)) for k, v in given.items())))
    return F.coalesce(table[F.col(level)], F.lit(float(given.get(OTHERS, 0.0))))


def share_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float) -> DataFrame:
    """Budget of every leaf. ``leaves`` has the levels and ``room``, the most tokens a leaf can give.

    Among siblings, a budget B is shared as min(room, weight x level) with one level for
    all, found by going through them from the least room per weight: each takes its room
    as long as that is less than its share of what the ones before it left.
    """
    parents = None
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("_w", _weight(path[-1], weights))
        nodes = nodes.withColumn("room", F.when(F.col("_w") > 0, F.col("room")).otherwise(0.0))
        if parents is None:
            nodes = nodes.withColumns({"_parent": F.lit(0), "_budget": F.lit(float(total))})
            siblings = Window.partitionBy("_parent")
        else:
            nodes = nodes.join(parents, above)
            siblings = Window.partitionBy(*above)
        order = siblings.orderBy(F.when(F.col("_w") > 0, F.col("room") / F.col("_w")).otherwise(0.0), path[-1])
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("_budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
        weight_left = F.sum("_w").over(siblings) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
        nodes = nodes.withColumn("_level", F.when(weight_left > 1e-12, F.greatest(left, F.lit(0.0)) / weight_left).otherwise(0.0))
        budget = F.least("room", F.col("_w") * F.max("_level").over(siblings))
        parents = nodes.select(*path, budget.alias("_budget"))
    return parents.withColumnRenamed("_budget", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    doc_id: str = "doc_id",
    text: str = "text",
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """The chosen rows of ``docs`` with all their columns, ``n_tokens`` and ``copies``.

    ``levels`` names the columns of the tree from the root down; ``weights`` maps a level
    to its values' weights. A value not named at a weighted level gets the weight of ``OTHERS``,
    or nothing if that isn't given; at a level without weights all values weigh the same. The default total is the number of tokens
    in ``docs``. ``copies`` says in how many epochs the row is taken, ``max_epochs`` at
    most; rows taken in none are left out. Documents stay whole: the one in which a
    budget ends is still taken. Null levels count as ``unknown``, and rows without
    tokens are never taken. Existing columns named like the two new ones are replaced.
    """
    shared_scratch(docs.sparkSession)
    keys = [f"_level{i}" for i in range(len(levels))]
    named = {k: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for k, c in zip(keys, levels, strict=True)}
    by_key = {k: weights[c] for k, c in zip(keys, levels, strict=True) if c in weights}
    docs = docs.drop("n_tokens", "copies").withColumns(named | {"_tie": F.xxhash64(F.col(doc_id), F.col(text))})
    slim = docs.select(*keys, "_tie", token_count(F.col(text)).alias("n_tokens")).where(F.col("n_tokens") > 0).checkpoint()

    leaves = slim.groupBy(*keys).agg(F.sum("n_tokens").alias("has")).withColumn("room", F.col("has") * float(max_epochs))
    leaves = leaves.checkpoint()
    if total_tokens is None:
        total_tokens = leaves.agg(F.coalesce(F.sum("has"), F.lit(0))).first()[0]
    plan = leaves.join(share_budgets(leaves, keys, by_key, total_tokens), keys)
    plan = plan.select(
        *keys,
        F.floor(F.col("budget") / F.col("has") + 1e-9).cast("int").alias("_epochs"),
        F.round(F.col("budget") - F.floor(F.col("budget") / F.col("has") + 1e-9) * F.col("has")).cast("bigint").alias("_rest"),
    ).checkpoint()
    few = plan.count() <= BROADCAST_LEAVES
    held = F.broadcast if few else (lambda df: df)

    # where in the random order of its last, partial epoch a leaf's budget ends
    place = F.xxhash64(F.lit(seed), F.col("_epochs"), F.col("_tie"))
    last = slim.join(held(plan.where(F.col("_rest") > 0)), keys).withColumn("_place", place)
    last = last.withColumn("_range", F.shiftright("_place", 64 - RANGES_BITS))
    sums = last.groupBy(*keys, "_range", "_rest").agg(F.sum("n_tokens").alias("_sum"))
    until = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_range"))
    ends = sums.withColumn("_before", until - F.col("_sum")).where(
        (F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_sum"))
    )
    inside = last.drop("_rest").join(held(ends.select(*keys, "_range", "_rest", "_before")), [*keys, "_range"])
    running = F.sum("n_tokens").over(Window.partitionBy(*keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1))
    cuts = (
        inside.withColumn("_start", F.col("_before") + F.coalesce(running, F.lit(0)))
        .where(F.col("_start") < F.col("_rest"))
        .groupBy(*keys)
        .agg(F.max("_place").alias("_cut"))
    )
    plan = plan.join(cuts, keys, "left").checkpoint()
    copies = F.col("_epochs") + F.when(place <= F.col("_cut"), 1).otherwise(0)
    taken = docs.join(held(plan), keys).withColumn("copies", copies).where(F.col("copies") > 0)
    taken = taken.withColumn("n_tokens", token_count(F.col(text))).where(F.col("n_tokens") > 0)
    return taken.drop(*keys, "_tie", "_epochs", "_rest", "_cut")
