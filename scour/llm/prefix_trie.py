"""The prefix trie of conversations: which opening turns they share, and what sharing saves.

Conversations are put in order, so that those with a common beginning are neighbours.
Within a partition of that order, neighbours are joined at the depth to which they agree,
deepest first, by union-find: each join makes a branching node, and the turns between a
node and the next join above it are nodes with one child. Only nodes on the way to a
partition's first or last conversation can go on in the next partition. They are all that
is left of a forest when it is contracted, and one task merges them across the borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.sources.sinks import stored

#: Bytes of a turn's digest.
TURN = 16
NODE = (
    "key binary, parent_key binary, open boolean, conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_bytes bigint, turn_bytes bigint, ends string"
)
_FIELDS = [f.split()[0] for f in NODE.split(", ")]
_TYPES = {"binary": pa.binary(), "boolean": pa.bool_(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SCHEMA = pa.schema([(f.split()[0], _TYPES[f.split()[1]]) for f in NODE.split(", ")])


class Node:
    """Conversations that begin alike; ``at`` is the place of one of them."""

    __slots__ = ("depth", "at", "low", "n", "children", "leaves", "saved", "ends", "parent", "open", "size")

    def __init__(self, depth: int, at: int):
        self.depth, self.at, self.low = depth, at, None
        self.n = self.children = self.leaves = self.saved = self.size = 0
        self.ends = self.parent = None
        self.open = False

    def adopt(self, child: Node) -> None:
        """Take over what a finished child has. An open child's own sums follow when it is merged."""
        child.parent = self
        self.n += child.n
        self.low = child.low if self.low is None else min(self.low, child.low)
        if not child.open:
            self.children += 1
            self.leaves += child.leaves
            self.saved += child.saved


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        mid = (low + high + 1) // 2
        if a[: mid * TURN] == b[: mid * TURN]:
            low = mid
        else:
            high = mid - 1
    return low


def forest(paths: list[bytes], sizes: list[list[int]], lows: list[int], counts: list[int], ends: list[str]) -> list[Node]:
    """All nodes of different paths in ascending order, the root last.

    Nodes that hold the first or last path are open: others may hold more of their conversations."""
    nodes: list[Node] = []
    leader = list(range(len(paths)))
    top, right = [], leader.copy()  # a group is led by its first path
    for i, path in enumerate(paths):
        node = Node(len(path) // TURN, i)
        node.low, node.n, node.ends = lows[i], counts[i], ends[i]
        top.append(node)

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    def finish(node: Node, i: int) -> None:
        node.open = i == 0 or right[i] == len(paths) - 1
        node.size = sizes[node.at][node.depth - 1] if node.depth else 0
        if not node.open:
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.size
        nodes.append(node)

    def raised(i: int, depth: int) -> Node:
        """The node of group ``i`` at ``depth``, with nodes of one child down to its present top."""
        while top[i].depth > depth:
            finish(top[i], i)
            above = Node(top[i].depth - 1, top[i].at)
            above.adopt(top[i])
            top[i] = above
        return top[i]

    edges = sorted((-common_turns(a, b), i) for i, (a, b) in enumerate(zip(paths, paths[1:])))
    for depth, i in edges:
        a, b = find(i), find(i + 1)
        child = raised(b, 1 - depth)
        finish(child, b)
        raised(a, -depth).adopt(child)
        leader[b], right[a] = a, right[b]
    root = find(0)
    finish(raised(root, 0), root)
    return nodes


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _SCHEMA.types, strict=True)], schema=_SCHEMA)


def _partition_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a partition; open ones carry a key that is the same in every partition."""
    columns: dict[str, list] = {c: [] for c in ("path", "sizes", "low", "n", "ends")}
    for batch in batches:
        for name, values in columns.items():
            values += batch.column(name).to_pylist()
    paths = columns["path"]
    if not paths:
        return
    keys: dict[tuple[int, int], bytes] = {}
    for at in {0, len(paths) - 1}:
        running = hashlib.sha256()
        for depth in range(len(paths[at]) // TURN + 1):
            keys[at, depth] = running.digest()[:TURN]
            running.update(paths[at][depth * TURN : (depth + 1) * TURN])
    shared = common_turns(paths[0], paths[-1])

    def key(node: Node) -> bytes:
        """An open node holds the first path, the last one, or both."""
        first = node.depth <= shared or common_turns(paths[node.at], paths[0]) >= node.depth
        return keys[0 if first else len(paths) - 1, node.depth]

    rows = []
    for x in forest(paths, columns["sizes"], columns["low"], columns["n"], columns["ends"]):
        above = x.parent
        outside = above is not None and above.open
        rows.append(
            (
                key(x) if x.open else None, key(above) if outside else None, x.open, x.low, x.depth,
                None if above is None or outside else above.low, x.n, x.children, x.leaves, x.saved, x.size, x.ends,
            )
        )
        if len(rows) == 10_000:
            yield _table(rows)
            rows = []
    yield _table(rows)


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open nodes of all partitions, added up by key and then from the deepest to the root."""
    merged: dict[bytes, dict] = {}
    for batch in batches:
        for row in batch.to_pylist():
            node = merged.setdefault(row["key"], row)
            if node is not row:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["ends"] = node["ends"] or row["ends"]
                for c in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                    node[c] += row[c]
    for node in sorted(merged.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_bytes"] += (node["n_convs"] - 1) * node["turn_bytes"]
        if node["depth"]:
            above = merged[node["parent_key"]]
            node["parent_conv_id"] = above
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_bytes"] += node["saved_bytes"]
    for node in merged.values():
        node["parent_conv_id"] = node["parent_conv_id"] and node["parent_conv_id"]["conv_id"]
    rows = [tuple(node[f] for f in _FIELDS) for node in merged.values()]
    for i in range(0, len(rows), 10_000):
        yield _table(rows[i : i + 10_000])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (same, conv_id) in order become texts of comma-joined ids, one for each ``same`` and batch."""
    for batch in batches:
        groups: dict[bytes, list[int]] = {}
        for same, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            groups.setdefault(same, []).append(conv_id)
        columns = [list(groups), [ids[0] for ids in groups.values()], [",".join(map(str, ids)) for ids in groups.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()), strict=True)], ["same", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each group's texts, which come in order; no text is kept."""
    table = lambda same, ends: pa.RecordBatch.from_arrays([pa.array(same, pa.binary()), pa.array(ends, pa.string())], ["same", "ends"])
    current, running = None, hashlib.sha256()
    for batch in batches:
        done: tuple[list, list] = [], []
        for same, ids in zip(batch.column("same").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if same != current:
                if current is not None:
                    done[0].append(current)
                    done[1].append(running.hexdigest())
                current, running = same, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        yield table(*done)
    if current is not None:
        yield table([current], [running.hexdigest()])


def conversation_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` is an array of structs with ``role`` and ``text``; null ones count as empty, and a
    null array as no turns. A node's members are the conversations that begin with its turns. Returns

    * ``conv_id``, the smallest member, ``depth``, the number of turns, and ``parent_conv_id``,
    * ``n_convs``, ``n_children`` and ``n_leaves`` (nodes below without children; a leaf counts itself),
    * ``saved_bytes``: what a prefix cache saves in this subtree, the UTF-8 bytes of each node's last text
      times its members but one,
    * ``ends_sha256``, the SHA-256 of the comma-joined ids of members that end here.

    Ids are whole numbers; rows without one are ignored, and repeated rows are members each.
    Other columns are ignored, and without any conversation there is no node. A conversation
    has to fit into memory, as 20 bytes a turn; any number of conversations may be alike.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    written = lambda t: F.concat_ws(":", F.length(role(t)).cast("string"), role(t), text(t))
    digests = F.transform(turns, lambda t: F.substring(F.sha2(written(t), 256), 1, 2 * TURN))
    convs = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("bigint").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(digests, "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform(turns, lambda t: F.octet_length(text(t))), F.array().cast("array<int>")).alias("sizes"),
    )
    same = F.unhex(F.sha2("path", 256)).alias("same")
    alike = convs.groupBy(same).agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("low"), F.count("*").alias("n")
    )
    # a hot conversation's ids are sorted and joined by many tasks before one digests the texts
    ids = convs.select(same, "conv_id").repartitionByRange("same", "conv_id").sortWithinPartitions("same", "conv_id")
    texts = ids.mapInArrow(_joined, "same binary, first bigint, ids string").repartition("same").sortWithinPartitions("same", "first")
    alike = alike.join(texts.mapInArrow(_digests, "same binary, ends string"), "same").select("path", "sizes", "low", "n", "ends")

    ordered = alike.repartitionByRange("path").sortWithinPartitions("path")
    nodes = stored(ordered.mapInArrow(_partition_nodes, NODE), "trie-nodes")
    borders = stored(nodes.where("open").repartition(1).mapInArrow(_merge_open, NODE), "trie-borders")
    inner = nodes.where("not open")
    above = borders.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    below = inner.where(F.col("parent_key").isNotNull()).join(above, "parent_key").withColumn("parent_conv_id", F.col("_above"))
    every = inner.where(F.col("parent_key").isNull()).unionByName(below.drop("_above")).unionByName(borders)
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
