"""Near-duplicate spellings: values within a few edits of each other.

No all-pairs comparison is made. Two strings within edit distance ``k`` always share a
string obtained by deleting at most ``k`` characters from each (the symmetric-delete
idea), so each value is expanded into its deletion variants, candidate pairs come from
an equi-join on the variant, and only those pairs are verified with Spark's built-in
``levenshtein``. Comparisons use the folded form (NFC, lower case, accents removed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.functions.text import fold_text
from scour.operators.components import connected_components


def _delete_one(x: Column) -> Column:
    """All strings made by deleting one character of ``x`` (empty for ``''``)."""
    n = F.length(x)
    seq = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(seq, lambda i: F.concat(F.substr(x, F.lit(1), i - 1), F.substr(x, i + 1)))


def deletion_variants(c: Column, k: int) -> Column:
    """The string itself plus every string made by deleting up to ``k`` characters."""
    level = F.array(c)
    out = level
    for _ in range(k):
        level = F.array_distinct(F.flatten(F.transform(level, _delete_one)))
        out = F.concat(out, level)
    return F.array_distinct(out)


def expand_variants(df: DataFrame, col: str, k: int, name: str = "_var") -> DataFrame:
    """One row per (row of ``df``, deletion variant of ``col`` with up to ``k`` deletions).

    Written as explodes over character positions with plain string expressions, which
    Spark compiles with whole-stage code generation (higher-order functions over arrays
    would be interpreted row by row).
    """
    out = df.withColumn(name, F.col(col))
    level = out
    for _ in range(k):
        pos = level.where(F.length(name) > 0).withColumn("_pos", F.explode(F.sequence(F.lit(1), F.length(name))))
        level = pos.withColumn(
            name, F.concat(F.substr(F.col(name), F.lit(1), F.col("_pos") - 1), F.substr(F.col(name), F.col("_pos") + 1))
        ).drop("_pos")
        out = out.unionByName(level)
    return out.distinct() if k > 1 else out


def candidate_pairs(values: DataFrame, groups, value: str, k: int) -> DataFrame:
    """Pairs of distinct values of the same group within ``k`` edits of each other.

    ``values`` holds one row per (groups..., value). Returns ``groups``, ``a``, ``b``
    with ``a < b`` by code point.
    """
    folded = values.select(*groups, F.col(value).alias("_v")).withColumn("_f", fold_text(F.col("_v")))
    expanded = expand_variants(folded, "_f", k)
    left = expanded.select(*groups, F.col("_var"), F.col("_v").alias("a"), F.col("_f").alias("fa"))
    right = expanded.select(*groups, F.col("_var"), F.col("_v").alias("b"), F.col("_f").alias("fb"))
    pairs = left.join(right, [*groups, "_var"]).where(F.col("a") < F.col("b")).select(*groups, "a", "b", "fa", "fb")
    pairs = pairs.dropDuplicates([*groups, "a", "b"])
    return pairs.where(F.levenshtein("fa", "fb") <= k).select(*groups, "a", "b")


def more_common_neighbour(counts: DataFrame, value: str, rows: str, max_distance: int = 2) -> DataFrame:
    """For each value, the most frequent value within ``max_distance`` edits that has
    strictly more rows (ties: smallest spelling). Values without one are left out."""
    pairs = candidate_pairs(counts.select(value), [], value, max_distance)
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    c1 = counts.select(F.col(value).alias("a"), F.col(rows).alias("rows"))
    c2 = counts.select(F.col(value).alias("b"), F.col(rows).alias("b_rows"))
    joined = both.join(c1, "a").join(c2, "b").where(F.col("b_rows") > F.col("rows"))
    best = joined.groupBy("a", "rows").agg(F.min(F.struct((-F.col("b_rows")).alias("neg"), F.col("b").alias("b"))).alias("m"))
    return best.select(
        F.col("a").alias(value),
        F.col("rows").cast("bigint").alias(rows),
        F.col("m.b").alias("suggestion"),
        (-F.col("m.neg")).cast("bigint").alias("suggestion_rows"),
    )


def spelling_clusters(values: DataFrame, groups, value: str, max_distance: int = 1) -> DataFrame:
    """Clusters of similar spellings within each group; singletons are left out.

    ``values`` holds one row per (groups..., value) plus any per-value columns, which
    are carried to the output next to ``cluster`` (the cluster's smallest value).
    """
    pairs = candidate_pairs(values.select(*groups, value), groups, value, max_distance)
    labels = connected_components(pairs, groups)
    out = values.join(labels.withColumnRenamed("node", value), [*groups, value])
    return out.withColumnRenamed("label", "cluster")
