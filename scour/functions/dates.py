"""Dates typed in by hand as day/month/year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings: one- or two-digit day and month with a four-digit year, or ISO text.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day_month_year(c) -> Column:
    """``'5/3/2024'`` and ``'05/03/2024'`` -> 2024-03-05; ``'2024-03-05'`` also reads.

    Anything else -- impossible dates such as ``31/02/2025``, two-digit years, other
    text -- becomes NULL rather than failing the job, so a later audit can report it.
    Accepting ISO text makes a second pass over already-parsed dates harmless.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d/M/yyyy"))
        .when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    )
