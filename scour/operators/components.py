"""Connected components of a graph held in a DataFrame.

Alternates two steps until nothing changes: every node's larger neighbours are tied to
the smallest node it knows, then its smaller ones are. Each pair of steps at least
roughly halves the distance of a node to its component's smallest node, whatever the
order of the nodes, and never holds more edges than the graph had. Every step is an
aggregate and an equi-join, so a node with very many neighbours is no single task's work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.sources.sinks import shared_scratch


def _tie_larger(edges: DataFrame, keys: list[str]) -> DataFrame:
    """(node, neighbour) for neighbour > node becomes (neighbour, smallest known to node)."""
    both = edges.unionByName(edges.select(*keys, F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(*keys, "high").agg(F.min("low").alias("_least"))
    larger = edges.select(*keys, F.col("low").alias("high"), F.col("high").alias("_node"))
    return (
        larger.join(least, [*keys, "high"])
        .select(*keys, F.col("_node").alias("high"), F.least("high", "_least").alias("low"))
        .distinct()
    )


def _tie_smaller(edges: DataFrame, keys: list[str]) -> DataFrame:
    """A node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy(*keys, "high").agg(F.min("low").alias("_least"))
    moved = (
        edges.join(least, [*keys, "high"])
        .where(F.col("low") != F.col("_least"))
        .select(*keys, F.col("low").alias("high"), F.col("_least").alias("low"))
    )
    return moved.unionByName(least.withColumnRenamed("_least", "low")).distinct()


def connected_components(edges: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Label every node of ``edges`` (``groups``, ``a``, ``b``) with its component's
    smallest node. Returns ``groups``, ``node``, ``label``.

    Runs until a pair of steps changes no edge, which is when every node is tied to its
    component's smallest node alone. Each pair of steps is checkpointed to the shared
    checkpoint folder, so a lost executor costs the work of one pair at most. Edges with
    a null end are ignored; a node tied only to itself is returned with itself.
    """
    shared_scratch(edges.sparkSession)
    keys = list(groups)
    ends = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        *keys, F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    ends = ends.distinct().checkpoint()
    alone = ends.where(F.col("high") == F.col("low")).select(*keys, F.col("low").alias("node"), F.col("low").alias("label"))
    tied, seen = ends.where(F.col("high") != F.col("low")), None
    while True:
        state = tied.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*keys, "high", "low")).alias("x")).first()
        if state == seen:
            break
        seen = state
        tied = _tie_smaller(_tie_larger(tied, keys), keys).checkpoint()
    members = tied.select(*keys, F.col("high").alias("node"), F.col("low").alias("label"))
    roots = tied.select(*keys, F.col("low").alias("node"), F.col("low").alias("label"))
    return members.unionByName(roots).unionByName(alone).groupBy(*keys, "node").agg(F.min("label").alias("label"))
