"""Grouped reports keyed on text that compares ignoring case and accents.

A group is labelled by the smallest of its spellings by code point, so the label is a
real value from the data and does not depend on which row happens to come first.

Spark plans an aggregate on a collated key as a sort-based aggregate, which would sort
every input row. Reports therefore aggregate in two steps: first by the exact spelling
(a hash aggregate, combined map-side, so a key holding a large share of the rows costs no
more than any other), then by the collated key over one row per distinct spelling.
This needs decomposable aggregates, built with the :class:`Agg` helpers below.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.functions.numbers import rounded_mean_from, scaled_units
from scour.functions.text import folded


@dataclass
class Agg:
    """A decomposable aggregate: partial aggregates, and how to combine them."""

    name: str
    partials: dict[str, Column]
    combine: Callable[[Callable[[str], Column]], Column]


def _p(name: str, part: str) -> str:
    return f"_p_{name}_{part}"


def agg_rows(name: str) -> Agg:
    return Agg(name, {"n": F.count(F.lit(1))}, lambda p: F.sum(p("n")).cast("bigint"))


def agg_count(name: str, c) -> Agg:
    c = F.col(c) if isinstance(c, str) else c
    return Agg(name, {"n": F.count(c)}, lambda p: F.sum(p("n")).cast("bigint"))


def agg_count_if(name: str, cond: Column) -> Agg:
    return Agg(name, {"n": F.sum(F.when(cond, 1).otherwise(0))}, lambda p: F.sum(p("n")).cast("bigint"))


def agg_sum(name: str, c, dtype: str = "bigint") -> Agg:
    c = F.col(c) if isinstance(c, str) else c
    return Agg(name, {"s": F.sum(c)}, lambda p: F.sum(p("s")).cast(dtype))


def agg_min(name: str, c) -> Agg:
    c = F.col(c) if isinstance(c, str) else c
    return Agg(name, {"m": F.min(c)}, lambda p: F.min(p("m")))


def agg_max(name: str, c) -> Agg:
    c = F.col(c) if isinstance(c, str) else c
    return Agg(name, {"m": F.max(c)}, lambda p: F.max(p("m")))


def agg_rounded_mean(name: str, c, places: int, rounding: str = "half_up", scale: int = 0) -> Agg:
    """Exact mean rounded to ``places`` (see :func:`scour.functions.numbers.rounded_mean`)."""
    c = F.col(c) if isinstance(c, str) else c
    return Agg(
        name,
        {"s": F.sum(scaled_units(c, scale)), "n": F.count(c)},
        lambda p: rounded_mean_from(F.sum(p("s")), F.sum(p("n")), places, rounding, scale),
    )


def agg_rate(name: str, hit: Column, c) -> Agg:
    """Share of non-NULL ``c`` values for which ``hit`` holds; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return Agg(
        name,
        {"h": F.sum(F.when(hit, 1).otherwise(0)), "n": F.count(c)},
        lambda p: F.when(F.sum(p("n")) > 0, F.sum(p("h")) / F.sum(p("n"))).cast("double"),
    )


def group_folded(df: DataFrame, keys, aggs, fold=None) -> DataFrame:
    """``groupBy`` where keys in ``fold`` (default: all string keys) are collated.

    ``aggs`` are :class:`Agg` helpers (two-step plan) or plain aggregate Columns (one
    step, for aggregates that do not decompose, such as sketches). Returns the keys
    (labels for folded ones) followed by the aggregates.
    """
    if fold is None:
        types = dict(df.dtypes)
        fold = [k for k in keys if types.get(k) == "string"]
    if aggs and all(isinstance(a, Agg) for a in aggs) and fold:
        partials = [expr.alias(_p(a.name, part)) for a in aggs for part, expr in a.partials.items()]
        exact = df.groupBy(*keys).agg(*partials)
        group_cols = [folded(k).alias(f"_fold_{k}") if k in fold else F.col(k) for k in keys]
        labels = [F.min(k).alias(f"_label_{k}") for k in keys if k in fold]
        finals = [a.combine(lambda part, a=a: F.col(_p(a.name, part))).alias(a.name) for a in aggs]
        out = exact.groupBy(*group_cols).agg(*labels, *finals)
        select = [F.col(f"_label_{k}").alias(k) if k in fold else F.col(k) for k in keys]
        return out.select(*select, *[a.name for a in aggs])
    if any(isinstance(a, Agg) for a in aggs):
        raise TypeError("Agg helpers need at least one folded key and no plain Columns beside them")
    group_cols = [folded(k).alias(f"_fold_{k}") if k in fold else F.col(k) for k in keys]
    labels = [F.min(k).alias(f"_label_{k}") for k in keys if k in fold]
    out = df.groupBy(*group_cols).agg(*labels, *aggs)
    select = [F.col(f"_label_{k}").alias(k) if k in fold else F.col(k) for k in keys]
    agg_names = [c for c in out.columns if not c.startswith("_fold_") and not c.startswith("_label_") and c not in keys]
    return out.select(*select, *agg_names)


def sum_rule_counts(parts, rules) -> DataFrame:
    """Stack one-row count tables into ``(rule, rows)`` and add them up per rule.

    Each part is a one-row aggregate whose columns are named after rules; a rule may
    appear in several parts (e.g. raw rows minus kept rows). Every rule gets a row.
    """
    long = None
    for part in parts:
        present = [r for r in rules if r in part.columns]
        cells = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in present]
        stacked = part.select(F.explode(F.array(*cells)).alias("x")).select("x.*")
        long = stacked if long is None else long.unionByName(stacked)
    return long.groupBy("rule").agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
