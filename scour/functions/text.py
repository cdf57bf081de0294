"""Text comparison that ignores letter case and accents.

The source tables are compared the way a case- and accent-insensitive database collation
would compare them: 'georia', 'GEORIA' and 'Géoria' are equal, a decomposed (NFD) accent
equals its precomposed form, but a trailing space still makes a different value.
Spark's ICU collation ``UNICODE_CI_AI`` has exactly these semantics and runs inside the
JVM, so grouping, joining and matching on it needs no Python code.

Stored values are never rewritten to the collated form: operators compare under the
collation and label a group with the smallest spelling by code point.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c) -> Column:
    """The column under the case- and accent-insensitive collation (a comparison key)."""
    return F.collate(_col(c), CASE_ACCENT_INSENSITIVE)


def text_equals(c, value: str) -> Column:
    """``c = value`` ignoring case and accents; NULL when ``c`` is NULL."""
    return folded(c) == F.lit(value)


def text_in(c, values) -> Column:
    """``c IN values`` ignoring case and accents."""
    return folded(c).isin([F.lit(v) for v in values])


def _accent_table() -> tuple[str, str]:
    """Every precomposed character of the Basic Multilingual Plane whose canonical
    decomposition is one base character plus combining marks, and that base character."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASES = _accent_table()


def fold_text(c) -> Column:
    """Folded text for edit-distance work: lower case with accents removed.

    Collations answer "equal or not"; similarity search needs the folded string itself.
    Decomposed accents (combining marks) are deleted and precomposed letters are mapped
    to their base letter, all with built-in JVM expressions, so the result equals
    NFC(strip-marks(NFD(lower(x)))) for text in the Basic Multilingual Plane.
    """
    lowered = F.lower(_col(c))
    return F.translate(F.regexp_replace(lowered, r"\p{Mn}", ""), _ACCENTED, _BASES)
