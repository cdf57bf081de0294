"""Near-duplicate documents by weighted minhashing (BagMinHash).

A document is the multiset of its word 5-grams. For every 5-gram and signature component,
a Poisson process scatters points over the axis of weights; a document sees those below
the 5-gram's count, and keeps the earliest of each component. Two documents agree in a
component exactly as often as their weighted Jaccard similarity says. The processes are
drawn hierarchically: one stream of points for all components and a whole dyadic range of
weights, each point then falling to a component and a place in the range. Only the few
points that are early enough to matter are ever drawn.

Signatures are cut into bands, documents that share a band are paired, and the multiset
overlap of each pair is computed from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.linking import bucket_pairs, count_hashes, crowded, linked_groups, shared_keys, with_weight
from scour.sources.sinks import shared_scratch, stored

SHINGLE = 5
#: 5-grams are counted in up to 2 to this power bytes, 32 MB.
MOST_COUNT_BITS = 25
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column) -> Column:
    """Hashes of the words between white space, in lower case; empty for a null text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(document number, hash) of every word 5-gram; a shorter text is one shorter gram."""
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    if not sizes.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = mix(np.concatenate(docs).astype(np.int64).view(np.uint64))
    ends = np.repeat(np.cumsum(sizes), sizes)
    start = np.arange(len(words))
    first = start == ends - np.repeat(sizes, sizes)
    grams = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        inside = start + i < ends
        grams = grams * _STEP + np.where(inside, words[np.minimum(start + i, len(words) - 1)], np.uint64(0))
    keep = (start + SHINGLE <= ends) | first
    return np.repeat(np.arange(len(docs)), sizes)[keep], mix(grams[keep])


def counted(owner: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, gram) with their counts."""
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])))) if len(grams) else np.zeros(0, np.int64)
    return owner[new], grams[new], np.diff(np.append(new, len(grams)))


def bag_signatures(n: int, owner: np.ndarray, grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Signatures (``n`` x ``size``) of weighted sets given as (owner, gram, count).

    A component is the time of its earliest point; documents share it only if they share
    the point. Documents without grams have infinite times.
    """
    times = np.full(n * size, np.inf)
    total = np.bincount(owner, counts, n)
    has = total > 0
    # ranges of weights [0, 1), [1, 2), [2, 4), ...: each gram has those that its count reaches into
    reach = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 2))), 0).astype(np.int64) + 1
    which = np.repeat(np.arange(len(grams)), reach)
    level = np.arange(len(which)) - np.repeat(np.cumsum(reach) - reach, reach)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seeds = mix(grams[which] + level.astype(np.uint64) * _STEP)
    who, count = owner[which], counts[which]
    until = np.where(has, (np.log(size) + 4) / np.maximum(total, 1), 0)
    active = np.arange(len(which))
    while len(active):  # once more, with a later end, for the few documents with an empty component
        end = until[who[active]]
        at, seed, now = np.zeros(len(active)), seeds[active], active
        while len(now):
            seed = mix(seed + _STEP)
            at = at - np.log1p(-(seed >> np.uint64(11)).astype(np.float64) * 2.0**-53) / (size * width[now])
            early = at <= end
            now, seed, at, end = now[early], seed[early], at[early], end[early]
            place = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
            seen = low[now] + (place >> np.uint64(32)).astype(np.float64) * 2.0**-32 * width[now] < count[now]
            np.minimum.at(times, (who[now] * size + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % size)[seen], at[seen])
        missing = np.isinf(times.reshape(n, size)).any(axis=1) & has
        until = np.where(missing, until * 2, until)
        active = np.flatnonzero(missing[who])
    return times.reshape(n, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each document and band: the bucket, and a number close for alike documents,
    made of the components that follow the band."""
    bits = mix(signatures.view(np.uint64)).reshape(len(signatures), bands, rows)
    bucket = np.zeros(bits.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for r in range(rows):
        bucket = mix(bucket * _STEP + bits[:, :, r])
    flat = bits.reshape(len(signatures), bands * rows) & np.uint64(0xFF)
    sort = np.zeros_like(bucket)
    for i in range(8):
        sort = (sort << np.uint64(8)) | flat[:, (np.arange(bands) * rows + rows + i) % (bands * rows)]
    return bucket.view(np.int64), sort.view(np.int64)


def follow_alike(a: Column, b: Column) -> Column:
    """At least five of the eight components after the band agree.

    ``a`` and ``b`` are the numbers from ``band_keys``, a byte for each component. Of pairs of
    similarity 0.8, nineteen in twenty pass in any one band they share, and they share eight on average."""
    x = a.bitwiseXOR(b)
    for by in (4, 2, 1):  # the lowest bit of each byte tells if any of its bits differ
        x = x.bitwiseOR(F.shiftrightunsigned(x, by))
    return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101))) <= 3


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of the 5-grams of two texts given as word hashes."""
    owner, grams = shingles([a, b])
    owner, grams, counts = counted(owner, grams)
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    both = np.flatnonzero(grams[1:] == grams[:-1])
    shared = np.minimum(counts[both], counts[both + 1]).sum()
    every = counts.sum() - shared
    return float(shared / every) if every else 1.0


def add_common(texts: DataFrame) -> DataFrame:
    """``node`` of the texts with ``n``, their 5-grams, and ``common``, how many of these other texts may have, too.

    ``common`` is never too small, as 5-grams are counted by a part of their hash."""
    total = texts.agg(F.sum(F.size("words"))).first()[0] or 0
    bits = min(MOST_COUNT_BITS, max(10, total.bit_length() + 2))
    distinct = lambda words: counted(*shingles(words.tolist()))[1]
    counts = texts.sparkSession.sparkContext.broadcast(count_hashes(texts, distinct, bits))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, grams, times = counted(*shingles(batch["words"].tolist()))
            others = counts.value[grams >> np.uint64(64 - bits)] > 1
            n, common = (np.bincount(owner, weights, len(batch)).astype(np.int32) for weights in (times, times * others))
            yield pd.DataFrame({"node": batch["node"].to_numpy(), "n": n, "common": common})

    return texts.select("node", "words").mapInPandas(add, "node bigint, n int, common int")


def may_overlap(a: Column, b: Column, similarity: float) -> Column:
    """False if two texts, with ``n`` and ``common`` of ``add_common``, have too many 5-grams of their own to be ``similarity`` alike."""
    most = F.least(a["common"], b["common"])
    return most >= similarity * (a["n"] + b["n"] - most) - 1e-6


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    bands: int = 25,
    rows: int = 5,
) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id``, ``node``, ``is_first``.

    Documents of one class are linked by pairs whose 5-grams overlap by ``similarity`` or
    more (weighted Jaccard); texts with the same words are always linked. ``class_id`` is
    the smallest ``doc_id`` of the class, and ``is_first`` marks one row of it, with that
    id. One row per input row: null texts count as empty, all empty texts are one class,
    a null id is never the smallest unless the class has no other, and of repeated ids
    one row is marked. Other columns are ignored.

    A pair of similarity 0.8 shares a band with a probability over 0.9999. Texts are
    compared once however many copies they have. In buckets of more than two texts they first meet a neighbour and
    representatives, and then the texts of all groups that they are not in by then, as ``linked_groups`` says.
    """
    shared_scratch(docs.sparkSession)
    own = docs.select(F.col(doc_id).alias("doc_id"), word_hashes(F.col(text)).alias("words"))
    own = own.withColumn("node", F.xxhash64("words"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch = whole.iloc[i : i + 500]
                signatures = bag_signatures(len(batch), *counted(*shingles(batch["words"].tolist())), bands * rows)
                buckets, sorts = band_keys(signatures, bands, rows)
                yield pd.DataFrame({"node": batch["node"].to_numpy(), "buckets": list(buckets), "sorts": list(sorts)})

    signed = own.where(F.size("words") > 0).select("node", "words").mapInPandas(
        sign, "node bigint, buckets array<bigint>, sorts array<bigint>"
    )
    texts = stored(signed.groupBy("node").agg(F.first("buckets").alias("buckets"), F.first("sorts").alias("sorts")), "signatures")
    keys = texts.select(F.col("node").alias("id"), F.explode(F.arrays_zip("buckets", "sorts")).alias("k"))
    keys = shared_keys(keys.select(F.col("k.buckets").alias("bucket"), "id", F.col("k.sorts").alias("sort")))
    keys = stored(with_weight(keys), "bucket-keys")
    ends = keys.select(F.col("id").alias("node")).distinct()
    compared = stored(own.join(ends, "node", "left_semi").dropDuplicates(["node"]).select("node", "words"), "compared-texts")
    sizes = add_common(compared).withColumnRenamed("node", "id")
    keys = keys.join(sizes, "id").withColumn("sort", F.struct("sort", "n", "common")).drop("n", "common")
    keys = stored(keys, "text-keys")

    def close(a: Column, b: Column) -> Column:
        return may_overlap(a, b, similarity) & follow_alike(a["sort"], b["sort"])

    # one neighbour is enough to begin with, as all that stay apart meet later
    pairs = stored(bucket_pairs(keys, window=1, close=close), "text-pairs")
    full = crowded(keys, window=1)
    first, second = (compared.select(F.col("node").alias(c), F.col("words").alias(f"words_{c}")) for c in "ab")

    @F.pandas_udf("double")
    def overlaps(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([overlap(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    def linked(some: DataFrame) -> DataFrame:
        return some.join(first, "a").join(second, "b").where(overlaps("words_a", "words_b") >= similarity).select("a", "b")

    labels = linked_groups(full, pairs, linked, close).withColumnRenamed("label", "class")
    members = own.select("doc_id", "node").join(labels, "node", "left").withColumn("class", F.coalesce("class", "node"))
    return with_first_of_class(members.select("doc_id", "node", "class"))


def with_first_of_class(members: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``node`` and ``is_first`` from (doc_id, node, class)."""
    members = members.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    firsts = members.groupBy("class").agg(least.alias("first"))
    return members.join(firsts, "class").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "node", (F.col("row") == F.col("first.row")).alias("is_first")
    )


def first_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``near_duplicate_classes`` marks as first."""
    firsts = near_duplicate_classes(docs, doc_id, text, **how).where("is_first")
    firsts = firsts.select(F.col("doc_id").alias("_id"), F.col("node").alias("_node"))
    own = docs.withColumn("_words", F.xxhash64(word_hashes(F.col(text))))
    kept = own.join(firsts, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_node")))
    return kept.dropDuplicates(["_id", "_node"]).drop("_id", "_node", "_words")
