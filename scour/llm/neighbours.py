"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors has a codebook of its own, and a cell is a pair of centroids, one
from each. A query visits the cells in the order of their summed distance, which a heap
yields without looking at all pairs, until they hold enough vectors; these are ranked by
their true distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.sources.sinks import shared_scratch


def train_codebook(points: np.ndarray, k: int, rounds: int = 15, seed: int = 5) -> np.ndarray:
    """k-means centroids; fewer if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        own = squared(points, centroids).argmin(axis=1)
        centroids = np.stack([points[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Centroid pairs in ascending order of the sum of their two distances."""
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, pushed = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in pushed:
                pushed.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def nearest(query_ids, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top: int) -> pd.DataFrame:
    """The ``top`` nearest vectors of each query, its own id left out; ties to the smaller id."""
    rough, found = squared(queries, vectors), []
    for q, query, near in zip(query_ids, queries, rough, strict=True):
        near = np.where(ids == q, np.inf, near)
        least = np.partition(near, min(top, len(near)) - 1)[min(top, len(near)) - 1]
        some = np.flatnonzero((near <= least + 1e-9 * (1 + abs(least))) & (ids != q))
        score = np.sqrt(((vectors[some] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[some], score))[:top]
        found.append(pd.DataFrame({"query_id": q, "vec_id": ids[some][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: Column) -> Column:
    """Not null, not zero, and with finite components only."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    top: int = 10,
    centroids: int = 16,
    share: float = 0.75,
    least: int = 5_000,
    sample: int = 20_000,
    block: int = 20_000,
) -> DataFrame:
    """The ``top`` nearest rows of every row for which ``is_query`` holds, among all others.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance in
    double precision), ties to the smaller id. The codebooks are fitted on at most
    ``sample`` vectors; every vector is indexed. A query visits cells until they hold
    ``share`` of all vectors, and ``least`` at least. In vectors without clusters, near and
    far ones hardly differ, and recall comes only with a large share; with clusters, a far
    smaller one does.

    Vectors that are null, zero or hold a null or non-finite component take no part, nor do
    null ids and vectors of another length than most. Of rows with one id, the smallest
    vector counts. Of equal vectors, only the ``top`` + 1 smallest ids can be in a result,
    so only these are indexed. Other columns are ignored.
    """
    shared_scratch(vectors.sparkSession)
    own = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    own = own.where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    own = own.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("q").alias("q")).checkpoint()
    lengths = own.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, vec_id bigint, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    own = own.where(F.size("v") == lengths.n)
    half = lengths.n // 2
    drawn = np.array([r.v for r in own.select("v").orderBy(F.xxhash64("vec_id")).limit(sample).collect()])
    books = train_codebook(drawn[:, :half], centroids), train_codebook(drawn[:, half:], centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = np.stack(batch["v"].to_numpy()) if len(batch) else np.zeros((0, lengths.n))
            a, b = squared(v[:, :half], books[0]).argmin(axis=1), squared(v[:, half:], books[1]).argmin(axis=1)
            yield batch.assign(cell=a * len(books[1]) + b)

    copies = Window.partitionBy("v").orderBy("vec_id")
    indexed = own.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= top + 1).select("vec_id", "v")
    indexed = indexed.mapInPandas(assign, "vec_id bigint, v array<double>, cell int").checkpoint()
    held = {r.cell: r["count"] for r in indexed.groupBy("cell").count().collect()}  # a row per cell at most
    enough = max(least, math.ceil(share * sum(held.values())))
    parts = {cell: math.ceil(n / block) for cell, n in held.items()}
    n_queries = own.where("q").count()
    query_parts = max(1, math.ceil(n_queries / 2_000))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = []
            for v in batch["v"]:
                seen, own_cells = 0, []
                for a, b in cells_by_distance(*(squared(x[None], c)[0] for x, c in ((v[:half], books[0]), (v[half:], books[1])))):
                    cell = a * len(books[1]) + b
                    if cell in held:
                        own_cells += [cell * 1_000_000 + part for part in range(parts[cell])]
                        seen += held[cell]
                        if seen >= enough:
                            break
                cells.append(own_cells)
            yield batch.assign(blocks=cells)

    # blocks of at most ``block`` vectors meet blocks of about 2,000 queries
    visits = (
        own.where("q").select(F.col("vec_id").alias("query_id"), "v")
        .mapInPandas(visit, "query_id bigint, v array<double>, blocks array<bigint>")
        .select("query_id", "v", F.explode("blocks").alias("block"), F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).alias("part"))
    )
    n_parts = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[F.col("cell")]
    members = indexed.select(
        "vec_id", "v", (F.col("cell").cast("bigint") * 1_000_000 + F.pmod(F.xxhash64("vec_id"), n_parts)).alias("block"),
        F.explode(F.expr(f"sequence(0L, {query_parts - 1}L)")).alias("part"),
    )

    def rank(queries: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(some):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(
            queries["query_id"].to_numpy(), np.stack(queries["v"].to_numpy()), some["vec_id"].to_numpy(), np.stack(some["v"].to_numpy()), top
        )

    found = visits.groupBy("block", "part").cogroup(members.groupBy("block", "part")).applyInPandas(rank, result)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
