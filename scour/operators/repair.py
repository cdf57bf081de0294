"""Column repairs: the UPDATE statements of a cleaning script as column expressions.

Each rule sees the result of the rules before it, as consecutive UPDATEs would, and all
rules of a pass compile into one projection over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.functions.text import text_equals
from scour.operators._util import as_col


def recode(c, rules, insensitive: bool = True) -> Column:
    """Apply ``(old, new)`` rules in order; a value not matched is left alone."""
    out = as_col(c)
    for old, new in rules:
        hit = text_equals(out, old) if insensitive and isinstance(old, str) else out == F.lit(old)
        out = F.when(hit, F.lit(new)).otherwise(out)
    return out


# A UTF-8 byte-order mark read as Latin-1 turns into these three characters.
MISDECODED_BOM = "ï»¿"


def strip_header_bom(df: DataFrame) -> DataFrame:
    """Remove a mis-decoded (or raw) byte-order mark from the start of column names."""
    renames = {}
    for name in df.columns:
        fixed = name
        for mark in (MISDECODED_BOM, "﻿"):
            if fixed.startswith(mark):
                fixed = fixed[len(mark):]
        if fixed != name:
            renames[name] = fixed
    return df.withColumnsRenamed(renames) if renames else df
