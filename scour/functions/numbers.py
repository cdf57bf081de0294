"""Numbers held as text, and exact rounded means.

Text-to-number follows the coercion the cleaning scripts rely on: ``''`` counts as 0 in
reports (``blank='zero'``) or as missing while imputing (``blank='null'``); any other text
that is not a number (``'n/a'``) is NULL. Parsing goes through ``DECIMAL`` so that junk
such as ``'NaN'`` is rejected and one-decimal values stay exact.

Means are rounded from the exact integer sum and count, never from a floating-point or
already-rounded decimal average, so half-way cases round the same on every engine:
with ``s`` the sum of the values scaled to integers and ``n`` their count, the mean scaled
by ``10**places`` is ``q + r/n`` and is rounded up when ``2r >= n`` (half away from zero) or
when ``2r > n`` or ``2r = n`` with ``q`` odd (half to even).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for every value in the tables; scale 4 keeps up to four decimals exact.
_PARSE_TYPE = "decimal(30,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c, blank: str = "zero", dtype: str = _PARSE_TYPE) -> Column:
    """Text to an exact decimal. ``blank`` is ``'zero'`` or ``'null'`` for ``''``."""
    c = _col(c)
    parsed = c.try_cast(dtype)
    if blank == "zero":
        return F.when(c == F.lit(""), F.lit(0).cast(dtype)).otherwise(parsed)
    if blank == "null":
        return parsed
    raise ValueError(f"blank must be 'zero' or 'null', not {blank!r}")


def to_number(c, blank: str = "zero") -> Column:
    """Text to a double, with the blank rule of :func:`to_decimal`."""
    return to_decimal(c, blank).cast("double")


def round_half_even(c, places: int) -> Column:
    """Banker's rounding of an exact decimal expression."""
    return F.bround(_col(c), places)


def round_half_up(c, places: int) -> Column:
    """Half-away-from-zero rounding of an exact decimal expression."""
    return F.round(_col(c), places)


def format_one_decimal(c) -> Column:
    """A decimal written with exactly one decimal place, e.g. 70.2 -> '70.2'."""
    return _col(c).cast("decimal(30,1)").cast("string")


def scaled_units(c, scale: int = 0) -> Column:
    """The values of ``c`` times ``10**scale`` as exact integers (``decimal(38,0)``)."""
    return (_col(c).cast("decimal(38,%d)" % scale) * F.lit(10 ** scale)).cast("decimal(38,0)")


def rounded_mean_from(total, count, places: int, rounding: str = "half_up", scale: int = 0) -> Column:
    """Round ``total / count`` to ``places`` decimals, where ``total`` is a sum of values
    scaled by ``10**scale`` (see :func:`scaled_units`). NULL when ``count`` is 0."""
    if rounding not in ("half_up", "half_even"):
        raise ValueError(f"unknown rounding {rounding!r}")
    s = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    if places >= scale:
        num = s * F.lit(10 ** (places - scale)).cast("decimal(38,0)")
        den = n
    else:
        num = s
        den = n * F.lit(10 ** (scale - places)).cast("decimal(38,0)")
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    a = F.abs(num)
    r = (a % den).cast("decimal(38,0)")
    q = ((a - r) / den).cast("decimal(38,0)")
    if rounding == "half_up":
        up = (r * 2) >= den
    else:
        up = ((r * 2) > den) | (((r * 2) == den) & ((q % 2) == 1))
    mag = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(num < 0, -mag).otherwise(mag)
    value = (signed.cast("decimal(38,0)") / F.lit(10 ** places)).cast("double")
    return F.when(n > 0, value)


def rounded_mean(c, places: int, rounding: str = "half_up", scale: int = 0) -> Column:
    """Aggregate: exact mean of ``c`` rounded to ``places`` decimals, as a double.

    ``c`` must be an integer or a decimal with at most ``scale`` decimals (its values
    times ``10**scale`` are integers). NULLs are skipped; the mean of no values is NULL.
    ``rounding`` is ``'half_up'`` (away from zero) or ``'half_even'``.
    """
    return rounded_mean_from(F.sum(scaled_units(c, scale)), F.count(_col(c)), places, rounding, scale)
