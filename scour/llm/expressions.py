"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` reads it.

    Inside a lambda, an expression would otherwise be computed again for every element,
    even if it was named by an earlier ``withColumn``, as the optimizer merges projections."""
    return F.transform(F.array(value), use)[0]
