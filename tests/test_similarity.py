"""Near-duplicate spellings agree with an all-pairs brute force on small tables."""

import unicodedata

from pyspark.sql import functions as F

from scour.jobs import income
from scour.operators.components import connected_components
from scour.operators.similarity import deletion_variants


def fold(s):
    d = unicodedata.normalize("NFD", s)
    return unicodedata.normalize("NFC", "".join(ch for ch in d if unicodedata.category(ch) != "Mn").lower())


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletion_variants(spark):
    got = spark.range(1).select(deletion_variants(F.lit("abc"), 2).alias("v")).first().v
    assert sorted(got) == sorted({"abc", "bc", "ac", "ab", "a", "b", "c"})
    empty = spark.range(1).select(deletion_variants(F.lit(""), 1).alias("v")).first().v
    assert empty == [""]


def test_components_chain(spark):
    edges = spark.createDataFrame([("g", "b", "c"), ("g", "a", "b"), ("g", "x", "y"), ("h", "c", "d")], "g string, a string, b string")
    got = {(r.g, r.node): r.label for r in connected_components(edges, ["g"]).collect()}
    assert got == {("g", "a"): "a", ("g", "b"): "a", ("g", "c"): "a", ("g", "x"): "x", ("g", "y"): "x",
                   ("h", "c"): "c", ("h", "d"): "c"}


def test_components_of_a_long_chain_in_any_order(spark):
    import random

    mixed = random.Random(3).sample(range(1000), 1000)
    alternating = [x for pair in zip(range(500), range(999, 499, -1)) for x in pair]
    for ids in (mixed, alternating):
        edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
        assert {(r.node, r.label) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1000)}


def test_city_clusters_brute_force(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/household_income.parquet").where("city IS NOT NULL AND city <> ''")
    counts = {}
    for r in raw.groupBy("state_code", "county", "city").count().collect():
        counts[(r.state_code, r.county, r.city)] = r["count"]
    groups = {}
    for (s, c, city) in counts:
        groups.setdefault((s, c), []).append(city)
    expected = set()
    for g, cities in groups.items():
        parent = {x: x for x in cities}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for i, a in enumerate(cities):
            for b in cities[i + 1:]:
                if lev(fold(a), fold(b)) <= 1:
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
        members = {}
        for x in cities:
            members.setdefault(find(x), []).append(x)
        for m in members.values():
            if len(m) > 1:
                label = min(m)
                for x in m:
                    expected.add((g[0], g[1], x, label, counts[(g[0], g[1], x)]))
    got = {tuple(r) for r in income.city_spelling_clusters(spark, sf0001).collect()}
    assert got == expected


def test_state_typos_brute_force(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/household_income.parquet").where("state_name IS NOT NULL")
    counts = {r.state_name: r["count"] for r in raw.groupBy("state_name").count().collect()}
    expected = set()
    for s, n in counts.items():
        cands = [(t, m) for t, m in counts.items() if t != s and m > n and lev(fold(s), fold(t)) <= 2]
        if cands:
            best = min(cands, key=lambda tm: (-tm[1], tm[0]))
            expected.add((s, n, best[0], best[1]))
    got = {tuple(r) for r in income.state_typo_candidates(spark, sf0001).collect()}
    assert got == expected
    assert any(s.lower() == "georia" and t == "Georgia" for s, _, t, _ in got)
