"""Search against scores of every document, over made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from scour.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = []
    for q, text in queries:
        scored = []
        for i, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n) // length
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1)))
            score = sum(weight(w) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w in set(terms(text)) if w in c)
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(q, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[:2], x[2] or 0))[:k], 1)]
    return out


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x-y", "A1", "naïve"]
    text = lambda n: " ".join(r.choice(words[: r.randint(3, len(words))]) for _ in range(n))
    docs = [(i, text(r.choice([1, 5, 40, 200]))) for i in range(500)]
    docs += [(2**53 + 1, text(30)), (None, text(30)), (600, None), (601, ""), (602, "!? --"), (603, "w1 " * 30_000)]
    docs += [(700 + i, docs[0][1]) for i in range(20)] + [docs[0]]  # ties and a repeated row
    queries = [(i, text(r.choice([1, 2, 9, 30]))) for i in range(25)] + [(90, None), (91, "..."), (92, "nowhere"), (93, "W1 w1")]
    return docs, queries


@pytest.mark.parametrize("most_terms", [50_000, 40])
def test_search_equals_brute_force(spark, texts, most_terms):
    docs, queries = texts
    left = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, score int")
    right = spark.createDataFrame([(*q, 1) for q in [*queries, queries[0]]], "item string, text string, rank int")
    # small batches, so that later ones meet a threshold
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    try:
        got = search_documents(left.coalesce(1), right, query_id="item", k=5, most_terms=most_terms).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == sorted(brute_force(docs, queries, 5))


def test_empty_tables_give_no_results(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "query_id long, text string")
    assert search_documents(some.limit(0), asked).collect() == []
    assert search_documents(some, asked.limit(0)).collect() == []
