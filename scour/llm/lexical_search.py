"""Ranked lexical search: MaxScore with bounds for pairs of terms.

Every document is reduced once to how often it holds the queries' terms. Blocks of
documents are then indexed and searched where they lie, each on its own, and the best of
all blocks are ranked together.

The index of a block has, besides a list for each term, a list for pairs of terms that are
queried together: for every few documents, the most that a document with either or both
terms can gain. Rare terms seldom meet in a document, so a pair's bound is mostly far
below the sum of the two terms' own bounds. The bounds of a query's pairs add up to
what its documents can reach at most, and those that can't enter the results are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scour.sources.sinks import stored

#: Documents that share an entry in the lists of bounds.
GROUP = 64
#: Letters A to Z in lower case; other ASCII characters but digits and letters part terms.
_PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, in UTF-8."""
    return text.translate(_PLAIN).split() if text else []


def term_weight(n_docs: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term + 1)))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    n = ends - starts
    return np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())


class Block:
    """Inverted lists of some documents, with bounds for terms and for pairs of terms."""

    def __init__(self, n_docs: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int, pairs: np.ndarray):
        """Postings come as (document number, term, impact); ``pairs`` has two terms a row,
        the same one twice for a term without a partner."""
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, terms = docs[order], impacts[order], terms[order]
        self.n_docs, self.groups = n_docs, -(-n_docs // GROUP)
        cells = terms * self.groups + self.docs // GROUP
        self.starts = np.searchsorted(cells, np.arange(n_terms * self.groups + 1))
        own = np.zeros(n_terms * self.groups, np.int64)
        np.maximum.at(own, cells, self.impacts)
        own = own.reshape(n_terms, self.groups)
        self.bounds = np.maximum(own[pairs[:, 0]], own[pairs[:, 1]])
        first = np.zeros(n_docs, np.int64)
        for i in np.lexsort((pairs[:, 1], pairs[:, 0])):
            a, b = pairs[i]
            if a != b:
                of_a, of_b = self._whole(a), self._whole(b)
                first[self.docs[of_a]] = self.impacts[of_a]
                docs = self.docs[of_b]
                both = first[docs] > 0
                np.maximum.at(self.bounds[i], docs[both] // GROUP, (first[docs] + self.impacts[of_b])[both])
                first[self.docs[of_a]] = 0

    def _whole(self, term: int) -> slice:
        return slice(self.starts[term * self.groups], self.starts[(term + 1) * self.groups])

    def search(self, pairs: np.ndarray, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, with their scores. ``pairs`` are the numbers of
        the query's pairs, ``terms`` their terms."""
        bounds = self.bounds[pairs]
        open_ = np.flatnonzero(bounds.sum(axis=0) >= least)
        scores = np.zeros(self.n_docs if len(open_) else 0, np.int64)
        if len(open_):
            most = bounds[:, open_].max(axis=1)
            order = np.argsort(-most)
            left = np.cumsum(most[order][::-1])[::-1]
            for i, reach in zip(order, left, strict=True):
                for term in dict.fromkeys(terms[i].tolist()):
                    cells = term * self.groups + open_
                    at = ranges(self.starts[cells], self.starts[cells + 1])
                    if reach < least:  # no document gets in by what is left alone
                        at = at[scores[self.docs[at]] + reach >= least]
                    scores[self.docs[at]] += self.impacts[at]
        found = np.flatnonzero(scores >= least)
        return found, scores[found]


def _paired(terms: list[int], weights: np.ndarray) -> list[tuple[int, int]]:
    """Terms in pairs of similar weight, rare ones first; the last may be left with itself."""
    terms = sorted(terms, key=lambda t: (-weights[t], t))
    return [(terms[i], terms[min(i + 1, len(terms) - 1)]) for i in range(0, len(terms), 2)]


def _query_blocks(queries: DataFrame, most_terms: int) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Queries as (id, terms), in blocks of about ``most_terms`` terms; those without terms are left out."""
    block, size = [], 0
    for query_id, text in queries.distinct().toLocalIterator():
        if terms := set(terms_of(text)):
            block.append((query_id, terms))
            size += len(terms)
        if size >= most_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, queries: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """The ``k`` best documents of each of some queries."""
    place = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    integers = pa.list_(pa.int32())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                own = {place[w]: c for w, c in Counter(words).items() if w in place}
                sizes.append(len(words))
                terms.append(list(own))
                counts.append(list(own.values()))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, integers), pa.array(counts, integers)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    counted = docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")
    counted = stored(counted.where("n > 0"), "term-counts")
    n_docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(n_docs, held.get(i, 0)) for i in range(len(place))], np.int64)
    paired = [_paired([place[t] for t in terms], weights) for _, terms in queries]
    numbers = {p: i for i, p in enumerate(sorted(set().union(*paired)))}
    pairs = np.array(list(numbers), np.int64)
    wanted = [(np.array([numbers[p] for p in own]), np.array(own, np.int64)) for own in paired]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none.astype(bool), none)] * len(wanted)  # id, id is missing, score
        for batch in batches:
            if not len(batch):
                continue
            per_doc = batch.column("terms").value_lengths().to_numpy()
            terms = batch.column("terms").flatten().to_numpy().astype(np.int64)
            times = batch.column("counts").flatten().to_numpy().astype(np.int64)
            lengths = 100 - 90 + (90 * batch.column("n").to_numpy() * n_docs) // length
            impacts = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * np.repeat(lengths, per_doc)))
            block = Block(len(batch), np.repeat(np.arange(len(batch)), per_doc), terms, impacts, len(weights), pairs)
            missing = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            for q, (own, its_terms) in enumerate(wanted):
                scores = best[q][2]
                found, new = block.search(own, its_terms, max(1, scores[k - 1]) if len(scores) >= k else 1)
                if len(found):
                    columns = [np.concatenate(c) for c in zip(best[q], (ids[found], missing[found], new), strict=True)]
                    top = np.lexsort((columns[0], columns[1], -columns[2]))[:k]
                    best[q] = tuple(c[top] for c in columns)
        sizes = [len(b[2]) for b in best]
        ids, missing, scores = (np.concatenate(c) for c in zip(*best, strict=True))
        asked = [q for (q, _), n in zip(queries, sizes, strict=True) for _ in range(n)]
        columns = [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(asked, pa.int64()), pa.array(ids, pa.int64(), mask=missing), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "query_id", "doc_id", "score"])

    found = counted.mapInArrow(search, "query bigint, query_id bigint, doc_id bigint, score bigint")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "doc_id", "score")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "query_id",
    query_text: str = "text",
    k: int = 10,
    most_terms: int = 50_000,
) -> DataFrame:
    """The ``k`` documents that match each query best: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters and digits; only A to Z are lower-cased. A document scores for every
    distinct term of the query that it holds: more for rare terms and for more occurrences, less in
    long documents. Ranks count from 1, and equal scores go by ascending ``doc_id``, null last.
    Only scores above 0 appear, so null and empty texts never do, nor queries without a match.

    Ids are whole numbers. Each row of ``docs`` is a document, repeated ones too; exact repeats of a query
    count once, and different texts with one id are ranked each on their own. Other columns
    are ignored. Queries are worked on in blocks of about ``most_terms`` terms, each of which
    reads all documents once.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    queries = queries.select(F.col(query_id).cast("bigint").alias("query_id"), F.col(query_text).cast("binary").alias("text"))
    out = docs.sparkSession.createDataFrame([], "query_id bigint, rank int, doc_id bigint, score bigint")
    for block in _query_blocks(queries, most_terms):
        out = out.unionByName(_search_block(docs, block, k))
    return out
