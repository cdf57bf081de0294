"""Secret scans: patterns, and strings that a primed compressor finds novel.

Known shapes of credentials are found by pattern. Beyond them, a string that follows a
sensitive word is a secret when it is news: zstandard, primed with a dictionary of
identifiers that code commonly holds, compresses the surrounding text with and without
the string, and the bytes that the string adds are compared with its length. Words and
identifiers that occur nearby or in the dictionary add next to nothing; random keys can't
be compressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE_WORDS = (*ASSIGN_WORDS, "credential", "bearer", "private key", "private_key", "auth")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.IGNORECASE | re.ASCII)
LEAST_CHARS = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}")
KINDS = ("assign", "access", "hex", "novel")

#: What code and configuration files commonly hold next to credentials.
IDENTIFIERS = (
    "import from return class def function const let var public private static final void string int bool true false "
    "null none self this new await async config settings environment process.env os.environ getenv client session "
    "request response header headers authorization bearer basic username user password passwd secret token api_key "
    "apikey access_key secret_key private_key public_key client_id client_secret credential credentials connection "
    "database host port localhost https:// http:// www. .com .org example placeholder changeme your_token_here "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of strings with the shape of a credential."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


class Novelty:
    """Marginal compressed bytes of a string within its surroundings."""

    def __init__(self, identifiers: str):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._zstd = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def added_bytes(self, before: str, candidate: str, after: str) -> int:
        around = (before + after).encode("utf-8", "replace")
        return len(self._zstd.compress(around + candidate.encode())) - len(self._zstd.compress(around))


def novel_spans(text: str, taken, novelty: Novelty, context: int, reach: int, least: float) -> list[tuple[int, int, str]]:
    """Strings within ``reach`` characters after a sensitive word that hold letters and
    digits, overlap no span in ``taken``, and add ``least`` bytes a character or more."""
    found: list[tuple[int, int, str]] = []
    if not any(w in (low := text.lower()) for w in SENSITIVE_WORDS):
        return found
    done = 0
    for word in SENSITIVE.finditer(text):
        at = max(word.end(), done)
        while start := CANDIDATE.search(text, at, word.end() + reach + LEAST_CHARS):
            m = CANDIDATE.match(text, start.start())  # to its end, which may lie further on
            at = done = m.end()
            s = m[0]
            if not (any(c.isdigit() for c in s) and any(c.isalpha() for c in s)):
                continue
            if any(a < m.end() and m.start() < b for a, b, _ in taken):
                continue
            before, after = text[max(0, m.start() - context) : m.start()], text[m.end() : m.end() + context]
            if novelty.added_bytes(before, s, after) >= least * len(s):
                found.append((*m.span(), "novel"))
    return found


def find_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    identifiers: str = IDENTIFIERS,
    context: int = 256,
    reach: int = 40,
    least: float = 0.6,
) -> DataFrame:
    """Spans of secrets in every text: ``doc_id``, ``spans`` (array of kind, start, end).

    Offsets count code points, the end is exclusive, and spans are ordered by start and
    then kind. One row per input row: a null or clean text has an empty array, and
    repeated rows are scanned each. Other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        novelty = Novelty(identifiers)
        for batch in batches:
            spans = []
            for t in batch["text"]:
                known = pattern_spans(t)
                every = known + novel_spans(t, known, novelty, context, reach, least)
                every.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                spans.append([{"kind": k, "start": a, "end": b} for a, b, k in every])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    kind = docs.select(doc_id).schema[0].dataType
    # as text, for pandas would round large ids next to a null one
    rows = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.mapInPandas(scan, "doc_id string, spans array<struct<kind:string,start:int,end:int>>")
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))
