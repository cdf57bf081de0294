"""Gap filling from related rows: the same group, or neighbouring periods.

Neighbours are periods, not rows: the value "one year before" comes from a
``RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING`` frame over the year, so a missing year is
never bridged by accident, as ``lag``/``lead`` would. Both neighbour frames share the
window's single shuffle and sort. The windows partition by entity (a country), whose row
count is bounded by the fixed span of years once repeated entity-periods are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.functions.numbers import to_decimal
from scour.functions.text import folded, text_equals
from scour.operators._util import any_null


def entity_window(entity: str, time: str, fold: bool = True):
    key = folded(entity) if fold else F.col(entity)
    return Window.partitionBy(key).orderBy(F.col(time))


def fill_from_group(
    df: DataFrame,
    col: str,
    group: str,
    priority,
    blank: str = "",
    fold_group: bool = True,
    skip_null: tuple[str, ...] = (),
) -> DataFrame:
    """Fill ``blank`` values of ``col`` with a value another row of the group holds.

    ``priority`` lists candidate values; the first one present anywhere in the group
    wins. Groups without a donor keep the blank. Rows whose ``skip_null`` columns (or the
    group itself) are NULL take no part, neither as donors nor as receivers.
    """
    eligible = ~any_null([group, *skip_null])
    w = Window.partitionBy(folded(group) if fold_group else F.col(group))
    fill = None
    for value in priority:
        present = F.bool_or(eligible & text_equals(col, value)).over(w)
        fill = F.when(present, F.lit(value)) if fill is None else fill.when(present, F.lit(value))
    c = F.col(col)
    filled = F.when(eligible & (c == F.lit(blank)) & fill.isNotNull(), fill).otherwise(c)
    return df.withColumn(col, filled)


def neighbour_frames(entity: str, time: str, fold: bool = True):
    """Frames holding exactly the row one period before and one period after.

    With ``fold=False`` the entity column is used as it is (e.g. an already collated key
    column shared by several windows, so that they share one shuffle).
    """
    w = entity_window(entity, time, fold)
    return w.rangeBetween(-1, -1), w.rangeBetween(1, 1)


def preview_neighbours(df: DataFrame, col: str, entity: str, time: str, places: int = 1) -> DataFrame:
    """Each blank of ``col`` beside its next and previous period's text and their mean.

    Only blanks whose entity has both neighbouring periods appear; ``proposed`` is the
    mean of the two rounded half to even, NULL unless both are numbers.
    """
    prev_w, next_w = neighbour_frames(entity, time)
    value = to_decimal(col, blank="null")
    base = df.where(~any_null([entity, time]))
    out = base.select(
        *df.columns,
        F.count(F.lit(1)).over(next_w).alias("_n_next"),
        F.count(F.lit(1)).over(prev_w).alias("_n_prev"),
        F.max(F.col(col)).over(next_w).alias("next_value"),
        F.max(F.col(col)).over(prev_w).alias("prev_value"),
        F.max(value).over(next_w).alias("_v_next"),
        F.max(value).over(prev_w).alias("_v_prev"),
    )
    proposed = F.bround((F.col("_v_next") + F.col("_v_prev")) / F.lit(2), places).cast("double")
    return (
        out.where((F.col(col) == F.lit("")) & (F.col("_n_next") > 0) & (F.col("_n_prev") > 0))
        .withColumn("proposed", proposed)
        .drop("_n_next", "_n_prev", "_v_next", "_v_prev")
    )


def neighbours_mean(col: str, entity: str, time: str, places: int = 1, fold: bool = True) -> Column:
    """The mean of the previous and next period's numbers, rounded half to even; NULL unless both are numbers."""
    prev_w, next_w = neighbour_frames(entity, time, fold)
    value = to_decimal(col, blank="null")
    return F.bround((F.max(value).over(prev_w) + F.max(value).over(next_w)) / F.lit(2), places)


def interpolate_gaps(df: DataFrame, col: str, entity: str, time: str, places: int = 1, fold: bool = True) -> DataFrame:
    """Write the mean of the previous and next period into each ``''`` of ``col``.

    Filled only when both neighbouring periods exist and hold numbers (``'0'`` is a
    number; ``''`` and junk are not). The values used are those before filling. The
    mean is rounded half to even and written with ``places`` decimals.
    """
    text = neighbours_mean(col, entity, time, places, fold).cast(f"decimal(30,{places})").cast("string")
    c = F.col(col)
    eligible = ~any_null([entity, time]) & (c == F.lit(""))
    return df.withColumn(col, F.when(eligible & text.isNotNull(), text).otherwise(c))


def with_line_value(df: DataFrame, col: str, entity: str, time: str, places: int, name: str) -> DataFrame:
    """``df`` with ``name``: where the straight line between the nearest earlier and later numbers
    of ``col`` passes a row, rounded half to even. The row's own value plays no part."""
    w = entity_window(entity, time)
    value = to_decimal(col, blank="null")
    known = F.when(value.isNotNull(), F.struct(F.col(time).alias("t"), value.alias("v")))
    before = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(known, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    ta, va, tb, vb = F.col("_before.t"), F.col("_before.v"), F.col("_after.t"), F.col("_after.v")
    passed = va + (vb - va) * (F.col(time) - ta).cast("decimal(10,0)") / (tb - ta).cast("decimal(10,0)")
    return df.withColumns({"_before": before, "_after": after}).withColumn(name, F.bround(passed, places)).drop("_before", "_after")


def interpolate_linear(df: DataFrame, col: str, entity: str, time: str, places: int = 1) -> DataFrame:
    """Straight-line fill of each ``''`` between the nearest earlier and later numbers.

    ``va + (vb - va) * (t - ta) / (tb - ta)``, rounded half to even, in exact decimal
    arithmetic. Missing periods and other blanks do not stop the search; a blank without
    a number on both sides stays blank.
    """
    alone = df.where(F.col(entity).isNull())  # never filled, and not one entity to be gathered in a task
    tmp = with_line_value(df.where(F.col(entity).isNotNull()), col, entity, time, places, "_line")
    text = F.col("_line").cast(f"decimal(30,{places})").cast("string")
    c = F.col(col)
    eligible = ~any_null([entity, time]) & (c == F.lit("")) & text.isNotNull()
    return tmp.withColumn(col, F.when(eligible, text).otherwise(c)).drop("_line").unionByName(alone)
