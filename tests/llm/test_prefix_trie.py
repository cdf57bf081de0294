"""The prefix trie against one built from every prefix, over made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from scour.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, path string"


def brute_force(convs):
    paths = {i: tuple((r or "", t or "") for r, t in turns or ()) for i, turns in convs}
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for i, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        saved = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        below = [sums[c] for c in children[p]]
        sums[p] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + saved)
    return {
        (
            members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), *sums[p],
            hashlib.sha256(",".join(str(i) for i in members[p] if paths[i] == p).encode()).hexdigest(),
        )
        for p in members
    }


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", range(4))
def test_trie_equals_brute_force(spark, many_partitions, seed):
    r = random.Random(seed)
    # few different made-up turns, so that conversations share openings across partitions
    turn = lambda: (r.choice(["user", "assistant", None]), r.choice(["hi", "höre", "", None, "a:b"]))
    convs = [(i * 7, [turn() for _ in range(r.choice([0, 1, 2, 3, 5]))]) for i in range(60)]
    convs += [(1000 + i, convs[5][1]) for i in range(30)] + [(2**53 + 1, [("user", "long")] * 300), (5000, None)]
    rows = [(i, turns, 0, "x") for i, turns in convs] + [(None, [("user", "no id")], 0, "x")]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_force(convs)
    assert len(got) == len(expected)
    assert {tuple(x) for x in got} == expected


def test_no_conversations_have_no_nodes_and_a_turnless_one_has_the_root(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    [root] = conversation_trie(spark.createDataFrame([(3, None, 0, "x")], SCHEMA)).collect()
    assert tuple(root)[:7] == (3, 0, None, 1, 0, 1, 0)
