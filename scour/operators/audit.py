"""Audit predicates: rows and keys that break a rule, reported without repairing them.

NULL never breaks a range rule and is never blank: the checks are written in SQL's
three-valued logic, so a NULL comparison drops the row from the findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.operators.aggregate import agg_rows, group_folded
from scour.operators._util import all_of, any_null, as_col


def out_of_range(c, lo, hi) -> Column:
    """True when ``c`` lies outside ``[lo, hi]``; NULL for a NULL value."""
    c = as_col(c)
    return (c < F.lit(lo)) | (c > F.lit(hi))


def find_out_of_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive bounds; NULLs are not reported."""
    return df.where(out_of_range(col, lo, hi))


def find_bad_dates(df: DataFrame, col, start, as_of) -> DataFrame:
    """Rows dated before ``start`` or after ``as_of``; unparsed (NULL) dates are skipped."""
    c = as_col(col)
    return df.where((c < F.lit(start).cast("date")) | (c > F.lit(as_of).cast("date")))


def find_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text equals ``''`` exactly. NULL and spaces are not blank."""
    return df.where(F.col(col) == F.lit(""))


def is_missing_number(c) -> Column:
    """True for 0 or NULL."""
    c = as_col(c)
    return c.isNull() | (c == F.lit(0))


def find_all_missing(df: DataFrame, cols) -> DataFrame:
    """Rows where every listed numeric column is 0 or NULL."""
    return df.where(all_of([is_missing_number(c) for c in cols]))


def find_duplicate_keys(
    df: DataFrame,
    keys,
    fold: tuple[str, ...] = (),
    count_name: str = "count",
) -> DataFrame:
    """Keys held by more than one row, with their row counts.

    Keys with a NULL part are never reported. Columns named in ``fold`` compare ignoring
    case and accents and are labelled by their smallest spelling. The count is a plain
    aggregate, so Spark combines it map-side before the shuffle and a key held by a
    large share of the rows costs no more than any other.
    """
    keyed = df.where(~any_null(keys))
    if fold:
        out = group_folded(keyed, list(keys), [agg_rows(count_name)], fold=list(fold))
    else:
        out = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return out.where(F.col(count_name) > 1).select(*keys, count_name)


def distinct_values(df: DataFrame, col: str, cond: Column | None = None) -> DataFrame:
    """The distinct values of ``col`` (exact comparison; NULL listed once)."""
    src = df if cond is None else df.where(cond)
    return src.select(col).distinct()


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency table of ``col``. ``COUNT(col)`` semantics: the NULL group counts 0."""
    return df.groupBy(col).agg(F.count(col).alias(count_name))
