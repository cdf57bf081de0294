"""Pieces of SQL (DuckDB dialect) that compare and round text and numbers as the Spark jobs do."""

from __future__ import annotations


def fold(x: str) -> str:
    return f"lower(strip_accents({x}))"


def rounded_mean(x: str, places: int, mode: str = "half_up", scale: int = 0) -> str:
    """SQL for the exact mean of ``x`` rounded to ``places`` (``x`` has ``scale`` decimals)."""
    s = f"CAST(sum(CAST(({x}) * {10 ** scale} AS HUGEINT)) AS HUGEINT) * {10 ** max(places - scale, 0)}"
    n = f"(count({x}) * {10 ** max(scale - places, 0)})"
    q = f"(abs({s}) // {n})"
    r = f"(abs({s}) % {n})"
    if mode == "half_up":
        up = f"(2 * {r} >= {n})"
    else:
        up = f"(2 * {r} > {n} OR (2 * {r} = {n} AND {q} % 2 = 1))"
    return (
        f"(CASE WHEN count({x}) = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * ({q} + CASE WHEN {up} THEN 1 ELSE 0 END) AS DOUBLE) / {10 ** places} END)"
    )
