"""Substring deduplication by compacting a De Bruijn graph of the corpus.

Every window of ``span`` words is an edge of the graph. Consecutive windows that share
their smallest inner 6-gram (the anchor) form a path without branches, which is handled
as one row instead of many: only paths whose anchor occurs again can repeat. A path that
occurs again as a whole is covered at once. Where paths meet in part of their words, at
the ends of a repeated passage, they are opened into their edges, and these are compared
one by one. Source coordinates (document and word number) say which occurrence is first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scour.sources.sinks import shared_scratch, stored

ANCHOR = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xD6E8FEB86659FD93)
_EMPTY = np.zeros(0, np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _OTHER
    return x ^ (x >> np.uint64(29))


def rolling(words: np.ndarray, n: int, step: np.uint64) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = out * step + words[i : i + len(out)]
    return mix(out)


def paths(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, content, first window, number of windows) of each path of a text."""
    windows = len(words) - span + 1
    if windows < 1:
        return _EMPTY, _EMPTY, _EMPTY, _EMPTY
    anchors = rolling(words, ANCHOR, _STEP)
    at = np.lib.stride_tricks.sliding_window_view(anchors, span - ANCHOR + 1).argmin(axis=1) + np.arange(windows)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, windows))
    edges = rolling(words, span, _OTHER)
    # the edges of a path, in their order, tell its words
    weighted = np.cumsum(mix(edges + (np.arange(windows) - np.repeat(first, count)).astype(np.uint64) * _STEP))
    last = first + count - 1
    content = weighted[last] - np.where(first > 0, weighted[first - 1], np.uint64(0))
    return anchors[at[first]].view(np.int64), content.view(np.int64), first, count


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", span: int = 20) -> DataFrame:
    """Texts without the words of passages that occur earlier in the corpus.

    Words are what lies between ASCII white space, unchanged. A word goes if it is in a
    window of ``span`` words whose sequence also starts earlier: in a smaller ``doc_id``, or
    further up in the same text. Windows are those of the input, so what is left may hold
    new repeats. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces. One row per input row: a null or short text loses nothing, a
    null id comes first, rows that repeat an id are ordered by a hash of their text, and
    rows that repeat both count as one document. Other columns are ignored.
    """
    shared_scratch(docs.sparkSession)
    # word numbers carry which text of the id they belong to, for ids that repeat
    which = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 41), 40)
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()
    whole_id = kind in ("bigint", "int", "smallint", "tinyint")
    words = F.transform(F.split("text", r"[ \t-\r]+"), lambda w: F.xxhash64(w))
    # splitting leaves an empty string before leading and after trailing white space
    hashed = own.select("doc_id", which.alias("base"), F.array_remove(words, F.xxhash64(F.lit(""))).alias("words"))

    def ids(values: list) -> pd.Series:
        return pd.Series(values, dtype="Int64" if whole_id else object)

    def find_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [paths(w.view(np.uint64), span) for w in (np.ascontiguousarray(x, np.int64) for x in batch["words"])]
            sizes = [len(r[0]) for r in rows]
            if not sum(sizes):
                continue
            anchor, content, first, count = (np.concatenate(c) for c in zip(*rows, strict=True))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].repeat(sizes).reset_index(drop=True).astype("Int64" if whole_id else object),
                    "at": batch["base"].to_numpy().repeat(sizes) + first, "n": count, "anchor": anchor, "content": content,
                }
            )

    found = hashed.mapInPandas(find_paths, f"doc_id {kind}, at bigint, n int, anchor bigint, content bigint")
    # counted in a window, as the paths are then found and shuffled once
    found = found.withColumn("_n", F.count("*").over(Window.partitionBy("anchor")))
    repeated = stored(found.where(F.col("_n") > 1).drop("_n"), "repeated-paths")
    place = F.struct("doc_id", "at")
    firsts = stored(repeated.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max("n").alias("n")), "first-paths")
    covered = repeated.join(firsts.drop("n"), ["anchor", "content"]).where(~place.eqNullSafe(F.col("first")))
    covered = covered.select("doc_id", "at", (F.col("n") + span - 1).alias("n"))

    # anchors with different paths: these may share some of their windows
    branching = firsts.groupBy("anchor").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("anchor")
    opened = firsts.join(branching, "anchor", "left_semi").select("first.doc_id", "first.at", "n")

    def by_document(spans: DataFrame) -> DataFrame:
        """Spans gathered at their texts, of which ``own`` is dealt out once for both uses."""
        spans = spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("at", "n")).alias("spans"))
        return own.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "spans")

    def marked(base: int, n_words: int, spans) -> np.ndarray:
        """Flags of the words that spans with this base cover."""
        steps = np.zeros(n_words + 1, np.int64)
        for s in spans if spans is not None else ():
            if 0 <= s["at"] - base < n_words:
                steps[s["at"] - base] += 1
                steps[min(s["at"] - base + s["n"], n_words)] -= 1
        return np.cumsum(steps[:-1]) > 0

    def find_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, places, edges, checks = [], [], [], []
            for key, base, w, spans in batch.itertuples(index=False):
                w = np.ascontiguousarray(w, np.int64).view(np.uint64)
                if len(w) < span:
                    continue
                at = np.flatnonzero(marked(base, len(w) - span + 1, spans))
                keys += [None if pd.isna(key) else key] * len(at)
                places.append(base + at)
                edges.append(rolling(w, span, _OTHER)[at].view(np.int64))
                checks.append(rolling(w, span, _STEP)[at].view(np.int64))
            if keys:
                yield pd.DataFrame(
                    {"doc_id": ids(keys), "at": np.concatenate(places), "edge": np.concatenate(edges), "check": np.concatenate(checks)}
                )

    texts = by_document(opened).where(F.col("spans").isNotNull())
    texts = texts.select("doc_id", which.alias("base"), F.array_remove(words, F.xxhash64(F.lit(""))).alias("words"), "spans")
    edges = stored(texts.mapInPandas(find_edges, f"doc_id {kind}, at bigint, edge bigint, check bigint"), "edges")
    earliest = edges.groupBy("edge", "check").agg(F.min(place).alias("first"), F.count("*").alias("_n")).where(F.col("_n") > 1)
    later = edges.join(earliest, ["edge", "check"]).where(~place.eqNullSafe(F.col("first")))
    covered = covered.unionByName(later.select("doc_id", "at", F.lit(span).alias("n")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for base, t, spans in zip(batch["base"], batch["text"], batch["spans"], strict=True):
                split = t.encode("utf-8", "replace").split()
                gone = marked(base, len(split), spans)
                kept.append(b" ".join([w for w, g in zip(split, gone.tolist(), strict=True) if not g]).decode())
                n_words.append(len(split))
                n_removed.append(int(gone.sum()))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].astype("Int64" if whole_id else object), "n_words": n_words, "n_removed": n_removed, "kept": kept}
            )

    final = by_document(covered).select("doc_id", which.alias("base"), "text", "spans")
    return final.mapInPandas(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
