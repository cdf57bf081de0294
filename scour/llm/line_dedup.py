"""Fuzzy line deduplication over a whole corpus.

Lines are compared in lower case with everything but letters and digits read as one
space. A line cut into one more run of words than it may have edits keeps one run whole, so lines that are
similar have a run in common, and few others do. Lines with a run that many have are looked up by pairs of neighbouring
words instead: few edits leave most pairs unchanged, so similar lines share one of the rarest pairs of each. Where
many lines share a pair, they are ordered by the SimHash of their words. Lines that meet are compared, unless a sketch of their words already
rules the pair out. Those that are similar by edit distance are links, and of every connected group of
lines one occurrence stays in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.llm.expressions import let
from scour.llm.linking import bucket_pairs, count_hashes, crowded, linked_groups, shared_keys
from scour.sources.sinks import shared_scratch, stored

#: Longs of 64 bits in the sketch of a line's words.
SKETCH_LONGS = 4
#: Pairs of words are counted in up to 2 to this power bytes, 32 MB.
MOST_COUNT_BITS = 25
#: Runs of words are marked in up to 2 to this power bits, 32 MB.
MOST_MARK_BITS = 28
#: Lines that share a run of words with more than so many are looked up by their rare pairs of words.
MOST_SHARING = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.zeros(0, np.int64)


def normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^a-z0-9\p{L}\p{N}]+", " "))


def _majorities(hashes: Column, n: Column, shift: int, width: int) -> Column:
    """Every ``width``-th bit from ``shift`` on, set if over half of the hashes have it.

    They are counted in the fields, ``width`` bits each, of one long. A field starts so far
    below its second-highest bit that this bit tells the majority in the end."""
    ones = F.lit(sum(1 << i for i in range(0, 64, width)))
    start = (F.lit(2 ** (width - 2) - 1) - F.floor(n / 2)) * ones
    seen = lambda h: F.shiftrightunsigned(h, shift) if shift else h
    counts = F.aggregate(hashes, start, lambda sums, h: sums + seen(h).bitwiseAND(ones))
    return F.shiftleft(F.shiftrightunsigned(counts, width - 2).bitwiseAND(ones), shift)


def simhash(words: Column) -> Column:
    """Bit i is set if more than half of the distinct words have bit i set in their hash.

    Counting each word once keeps the few words that every line has from deciding it.
    Narrow counters hold up to 127 words and take half as many passes as wide ones."""
    every = lambda hashes, width: reduce(Column.bitwiseOR, (_majorities(hashes, F.size(hashes), s, width) for s in range(width)))
    fitting = lambda hashes: (
        F.when(F.size(hashes) < 128, every(hashes, 8)).when(F.size(hashes) <= 32_000, every(hashes, 16)).otherwise(every(hashes, 32))
    )
    return let(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), fitting)


def most_edits(a: Column, b: Column, similarity: float) -> Column:
    """Edits that lines of ``a`` and ``b`` words may differ by."""
    return F.floor(F.greatest(a, b) * (1 - similarity) + 1e-9).cast("int")


def edits(a: list[str], b: list[str]) -> int:
    """Words to change, add or leave out until one list is the other.

    A column of the table of distances is held in the bits of two integers: where it goes up and where down (Myers, 1999)."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, found = every, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = (down | ~(across | up)) & every, up & across
        found += bool(more & last) - bool(fewer & last) if a else 1
        more, fewer = more << 1 | 1, fewer << 1
        same |= down
        up, down = (fewer | ~(same | more)) & every, more & same & every
    return found


def alike(a: str, b: str, similarity: float) -> bool:
    """1 - edits / words of the longer is ``similarity`` or more, for two lines."""
    a, b = a.split(" "), b.split(" ")
    most = int(max(len(a), len(b)) * (1 - similarity) + 1e-9)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:][::-1], b[start:][::-1]
    end = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return edits(a[end:], b[end:]) <= most


def pair_hashes(words: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(line number, hash) of every two neighbouring words of lines given as word hashes."""
    sizes = np.fromiter(map(len, words), np.int64)
    every = np.concatenate([*words, _EMPTY]).astype(np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    hashes = (every[inside] * _STEP) ^ every[inside + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _STEP
    return owner[inside], hashes ^ (hashes >> np.uint64(29))


def rare_pairs(words: Iterable[np.ndarray], counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(line number, key) of some pairs of neighbouring words, of which lines that are ``similarity`` alike share one.

    An edit breaks two pairs at most, so 2k + 1 different pairs of each line are enough for k edits, as many as the
    longest line may have that is still similar. All lines choose theirs by one fixed order, the rarest first. Those that occur
    once are left out in the end, as no other line has them. Lines too short for an edit have no key; they can only repeat exactly."""
    sizes = np.fromiter(map(len, words), np.int64)
    most = np.floor(sizes * (1 - similarity) / similarity + 1e-9).astype(np.int64)
    owner, hashes = pair_hashes(words)
    seen = counts[hashes >> np.uint64(65 - len(counts).bit_length())]
    # line, count and hash in one number each, so that a plain sort puts them in order
    key = (seen.astype(np.uint64) << np.uint64(42)) | (hashes & np.uint64((1 << 42) - 1))
    order = np.sort((owner.astype(np.uint64) << np.uint64(50)) | key)
    order = order[np.concatenate(([True], order[1:] != order[:-1]))[: len(order)]]
    owner, key = (order >> np.uint64(50)).astype(np.int64), order & np.uint64((1 << 50) - 1)
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    chosen = (most[owner] > 0) & (place <= 2 * most[owner]) & (key >> np.uint64(42) > 1)
    return owner[chosen], key[chosen].view(np.int64)


def pair_keys(different: DataFrame, similarity: float) -> DataFrame:
    """``bucket`` and ``id``: the ``rare_pairs`` of lines, given as ``line``, ``plain`` and ``n`` words."""
    total = different.agg(F.sum("n")).first()[0] or 0
    hashed = different.where("n > 1").select("line", F.transform(F.split("plain", " "), lambda w: F.xxhash64(w)).alias("words"))
    counts = different.sparkSession.sparkContext.broadcast(count_hashes(hashed, lambda words: pair_hashes(words)[1], min(MOST_COUNT_BITS, max(10, total.bit_length() + 1))))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), 1 << 14):
                batch = whole.iloc[i : i + (1 << 14)]
                owner, keys = rare_pairs(batch["words"], counts.value, similarity)
                yield pd.DataFrame({"bucket": keys, "id": batch["line"].to_numpy()[owner]})

    return hashed.mapInPandas(choose, "bucket bigint, id bigint")


def run_words(n: np.ndarray, similarity: float) -> np.ndarray:
    """Words in each run of a line of ``n`` words, which has one more run than it may have edits; 0 if it may have none."""
    most = np.floor(n * (1 - similarity) + 1e-9).astype(np.int64)
    return np.where(most > 0, n // (most + 1), 0)


def word_runs(words: Iterable[np.ndarray], similarity: float, every: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line number, hash, is cut) of runs of words, of which lines that are ``similarity`` alike share one.

    Each line is cut into runs that don't overlap. No more edits than it may have leave one of them whole, so it is
    somewhere in every similar line that is no longer. With ``every``, all runs come that a longer line may be cut into, too."""
    sizes = np.fromiter(map(len, words), np.int64)
    hashes = np.concatenate([*words, _EMPTY]).astype(np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    n = sizes[owner]
    at = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    longest = np.floor(sizes / similarity + 1e-9).astype(np.int64)
    lengths = run_words(np.arange(max(longest, default=0) + 1), similarity)
    found = []
    for length in np.unique(lengths[lengths > 0]):
        cut = lengths[sizes] == length
        seen = np.cumsum(lengths == length)
        some = seen[longest] > seen[np.maximum(sizes, 1) - 1] if every else cut
        start = np.flatnonzero(some[owner] & (at + length <= n))
        parts = np.floor(n[start] * (1 - similarity) + 1e-9).astype(np.int64) + 1
        part = -(-at[start] * parts // n[start])
        is_cut = cut[owner[start]] & (part < parts) & (part * n[start] // parts == at[start])
        if not every:
            start, is_cut = start[is_cut], is_cut[is_cut]
        run = np.zeros(len(start), np.uint64)
        for i in range(length):
            run = run * _STEP + hashes[start + i]
        run = (run ^ (run >> np.uint64(32))) * _STEP
        found.append((owner[start], run ^ (run >> np.uint64(29)), is_cut))
    if not found:
        return _EMPTY, _EMPTY.view(np.uint64), _EMPTY.astype(bool)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def mark_runs(hashed: DataFrame, bits: int, similarity: float) -> np.ndarray:
    """A bit for each value of the first ``bits`` bits of a hash, set if a line is cut into a run that has it."""
    size = min(1 << bits - 3, 1 << 17)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.zeros(1 << bits - 3, np.uint8)
        for batch in batches:
            places = np.unique(word_runs(batch["words"], similarity, every=False)[1] >> np.uint64(64 - bits)).astype(np.int64)
            if len(places):
                starts = np.flatnonzero(np.diff(places >> 3, prepend=-1))
                marks[places[starts] >> 3] |= np.bitwise_or.reduceat(np.uint8(1) << (places & 7).astype(np.uint8), starts)
        for part, some in enumerate(marks.reshape(-1, size)):
            if some.any():
                yield pd.DataFrame({"part": [part], "marks": [some.tobytes()]})

    def join(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.uint8)
        for some in parts:
            for marks in some["marks"]:
                total |= np.frombuffer(marks, np.uint8)
        yield pd.DataFrame({"part": [key[0]], "marks": [total.tobytes()]})

    result = "part int, marks binary"
    out = np.zeros(1 << bits - 3, np.uint8).reshape(-1, size)
    for row in hashed.select("words").mapInPandas(mark, result).groupBy("part").applyInPandas(join, result).toLocalIterator():
        out[row.part] = np.frombuffer(row.marks, np.uint8)
    return out.reshape(-1)


def run_keys(different: DataFrame, similarity: float) -> DataFrame:
    """``bucket``, ``id`` and ``size``: the ``word_runs`` that several lines share, one of which is cut there.

    Runs that no line is cut into are left out before the others are brought together, but for a few."""
    total = different.agg(F.sum("n")).first()[0] or 0
    hashed = different.where("n > 1").select("line", F.transform(F.split("plain", " "), lambda w: F.xxhash64(w)).alias("words"))
    bits = min(MOST_MARK_BITS, max(10, total.bit_length() + 2))
    marks = different.sparkSession.sparkContext.broadcast(mark_runs(hashed, bits, similarity))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), 1 << 12):
                batch = whole.iloc[i : i + (1 << 12)]
                owner, runs, is_cut = word_runs(batch["words"], similarity)
                place = runs >> np.uint64(64 - bits)
                marked = np.flatnonzero(marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                marked = marked[np.argsort(~is_cut[marked], kind="stable")]
                # a run that a line repeats counts once
                once = marked[np.unique(runs[marked] ^ (owner[marked].astype(np.uint64) * _STEP), return_index=True)[1]]
                yield pd.DataFrame({"bucket": runs[once].view(np.int64), "id": batch["line"].to_numpy()[owner[once]], "is_cut": is_cut[once]})

    keys = shared_keys(hashed.mapInPandas(choose, "bucket bigint, id bigint, is_cut boolean"))
    return keys.withColumn("_any", F.max("is_cut").over(Window.partitionBy("bucket"))).where("_any").select("bucket", "id", "size")


def line_keys(different: DataFrame, similarity: float) -> DataFrame:
    """``bucket``, ``id`` and ``size``, such that lines that are ``similarity`` alike share a bucket.

    These are runs of words, and rare pairs of words for the lines with a run that over ``MOST_SHARING`` lines have."""
    runs = stored(run_keys(different, similarity), "shared-runs")
    common = runs.where(F.col("size") > MOST_SHARING).select(F.col("id").alias("line")).distinct()
    common = stored(different.join(common, "line", "left_semi").select("line", "plain", "n"), "common-lines")
    pairs = shared_keys(pair_keys(common, similarity)).select("bucket", "id", "size")
    return runs.where(F.col("size") <= MOST_SHARING).union(pairs)


def sketches(words: Iterable[np.ndarray]) -> np.ndarray:
    """Longs for each line whose bits tell if an odd number of words fall to them; an edit changes two bits at most."""
    sizes = np.fromiter(map(len, words), np.int64)
    places = np.concatenate([*words, _EMPTY]).astype(np.int64).view(np.uint64) % np.uint64(64 * SKETCH_LONGS)
    bits, long = np.uint64(1) << (places & np.uint64(63)), places >> np.uint64(6)
    return np.stack([np.bitwise_xor.reduceat(np.where(long == i, bits, np.uint64(0)), np.cumsum(sizes) - sizes) for i in range(SKETCH_LONGS)]).view(np.int64)


def dedup_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, window: int = 6
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    Of each group of lines linked by an edit similarity of ``similarity`` or more (in words), the first
    occurrence stays (smallest ``doc_id``, then first in the text). Lines without a letter or
    digit always stay, and so do all rows and other columns: a text whose lines all occur
    earlier becomes empty, a null text stays null with no lines. Rows that repeat an id are
    told apart by their text; rows that repeat both count as one document. Existing
    columns named like the two new ones are replaced.

    Where over ``window`` + 1 lines share a run or pair of words, each first meets its neighbours and the pair's
    representatives, and then the lines of all groups that it is not in by then.
    """
    shared_scratch(docs.sparkSession)
    # the place of a line: which text of the id, then which line
    text_bits = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.col(text)), 41), 40)
    broken = F.split(F.col(text), "\n")
    lines = docs.select(F.col(doc_id).alias("doc_id"), text_bits.alias("_text"), F.posexplode(broken).alias("_at", "_line"))
    lines = lines.select("doc_id", (F.col("_text") + F.col("_at")).alias("at"), normalised(F.col("_line")).alias("plain"))
    lines = lines.where(F.col("plain") != "").withColumn("line", F.xxhash64("plain"))

    first = F.min(F.struct("doc_id", "at")).alias("first")
    different = lines.groupBy("line").agg(first, F.count("*").alias("weight"), F.first("plain").alias("plain"))
    n_words = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1
    different = stored(different.withColumn("n", n_words), "lines")

    keys = stored(line_keys(different, similarity), "shared-keys")
    met = keys.groupBy("id").agg(F.sum("size").alias("weight"), F.max("size").alias("most"))
    # lines are put in order by SimHash only where not all of them are compared
    bits = lambda own: F.when(F.col("most") > window + 1, simhash(own)).otherwise(F.lit(0).cast("bigint"))
    words = F.split("plain", " ")
    meeting = different.select(F.col("line").alias("id"), "plain", "n").join(met, "id")
    meeting = meeting.select("id", "weight", let(words, bits).alias("bits"), "n", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    names = [f"s{i}" for i in range(SKETCH_LONGS)]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.drop(columns="words").assign(**dict(zip(names, sketches(batch["words"]), strict=True)))

    signed = meeting.mapInPandas(sign, ", ".join(["id bigint, weight bigint, bits bigint, n int", *(f"{s} bigint" for s in names)]))
    keys = stored(keys.join(signed.select("id", "weight", F.struct("bits", "n", *names).alias("sort")), "id"), "line-keys")

    def close(a: Column, b: Column) -> Column:
        most = most_edits(a["n"], b["n"], similarity)
        changed = reduce(Column.__add__, (F.bit_count(a[f"s{i}"].bitwiseXOR(b[f"s{i}"])) for i in range(SKETCH_LONGS)))
        return (F.abs(a["n"] - b["n"]) <= most) & (changed <= 2 * most)

    pairs = stored(bucket_pairs(keys, window, close=close), "line-pairs")
    full = crowded(keys, window)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("line")).union(full.select("id")).distinct()
    compared = stored(different.join(ends, "line", "left_semi").select("line", "plain"), "compared-lines")
    a, b = (compared.select(F.col("line").alias(c), F.col("plain").alias(f"plain_{c}")) for c in "ab")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y, similarity) for x, y in zip(a, b, strict=True)], dtype=bool)

    def linked(some: DataFrame) -> DataFrame:
        return some.join(a, "a").join(b, "b").where(similar("plain_a", "plain_b")).select("a", "b")

    groups = linked_groups(full, pairs, linked, close)
    groups = groups.select(F.col("node").alias("line"), "label")
    repeated = different.join(groups, "line", "left").withColumn("label", F.coalesce("label", "line"))
    kept = repeated.groupBy("label").agg(F.min("first").alias("kept"), F.sum("weight").alias("_n")).where(F.col("_n") > 1)
    repeated = repeated.join(kept, "label").select("line", "kept")
    extra = lines.select("doc_id", "at", "line").join(repeated, "line").where(~F.struct("doc_id", "at").eqNullSafe(F.col("kept")))
    extra = extra.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("at").alias("_extra"))

    out = docs.drop("n_lines", "n_removed").join(extra, F.col(doc_id).eqNullSafe(F.col("_id")), "left")
    out = out.withColumn("_lines", broken)
    here = lambda extra: F.filter("_lines", lambda line, i: ~F.array_contains(extra["at"], extra["text"] + i))
    some = let(F.struct(F.col("_extra").alias("at"), text_bits.alias("text")), here)
    stays = F.when(F.col("_extra").isNull(), F.col("_lines")).otherwise(some)
    out = out.withColumn("_stays", stays).withColumns(
        {
            text: F.array_join("_stays", "\n"),
            "n_lines": F.greatest(F.size("_lines"), F.lit(0)),
            "n_removed": F.greatest(F.size("_lines") - F.size("_stays"), F.lit(0)),
        }
    )
    return out.drop("_id", "_extra", "_lines", "_stays")
