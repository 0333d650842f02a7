"""A trie over conversations: every shared opening once, with what hangs from it.

A turn is known by a fixed-width id: the length of its text, then a digest of role and text, both
big-endian. A conversation's key is its turn ids in order. Sorted keys are spread over tasks, and
each task files its share in an adaptive radix tree: nodes hold one key byte each, grow through
four layouts as they gain children, and skip bytes that all their keys share. A walk over the
tree gives one row for each depth that ends a turn.

Conversations that share an opening are neighbours in key order, so only the first and the last
key of a tree can have relatives elsewhere. The nodes on those two paths are added up across
trees at the end; all others are complete at once.

Turns are taken by ``turn``, nulls first, then by id. A null role or text counts as empty. Rows
without conv_id are left out. Copies of a conversation share all their nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.joined import joined_sha256
from rivulet.llm.tables import stored
from rivulet.operators.joins import lookup_join

_LENGTH_BYTES = 4
TURN_BYTES = _LENGTH_BYTES + 16
# Bytes of keys filed in one tree before it is walked and dropped; a key counts at least as a node.
TREE_BYTES = 1 << 24
_NODE_BYTES = 100

_SMALL_LAYOUTS = (4, 16)
_INDEXED_LAYOUT = 48


class Node:
    """A radix-tree node: the bytes that it skips, its children by next byte, and its members.

    Up to 16 children are found by searching their bytes, up to 48 through an index of 256 slots,
    and more in a table of 256.
    """

    __slots__ = ("skipped", "layout", "bytes", "children", "members", "smallest")

    def __init__(self, skipped: bytes):
        self.skipped = skipped
        self.layout = _SMALL_LAYOUTS[0]
        self.bytes = bytearray()
        self.children: list[Node | None] = []
        # Conversations that end here, and the smallest of them.
        self.members = 0
        self.smallest: int | None = None

    def child(self, byte: int) -> Node | None:
        if self.layout == 256:
            return self.children[byte]
        if self.layout == _INDEXED_LAYOUT:
            slot = self.bytes[byte]
            return self.children[slot - 1] if slot else None
        slot = self.bytes.find(byte)
        return self.children[slot] if slot >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Set the child for ``byte``, moving to a wider layout when this one is full."""
        if self.layout == 256:
            self.children[byte] = node
            return
        if self.layout == _INDEXED_LAYOUT:
            slot = self.bytes[byte]
        else:
            slot = self.bytes.find(byte) + 1
        if slot:
            self.children[slot - 1] = node
            return
        if len(self.children) == self.layout:
            self._grow()
            self.put(byte, node)
            return
        self.children.append(node)
        if self.layout == _INDEXED_LAYOUT:
            self.bytes[byte] = len(self.children)
        else:
            self.bytes.append(byte)

    def _grow(self) -> None:
        pairs = list(self.items())
        if self.layout == _SMALL_LAYOUTS[0]:
            self.layout = _SMALL_LAYOUTS[1]
        elif self.layout == _SMALL_LAYOUTS[1]:
            self.layout, self.bytes = _INDEXED_LAYOUT, bytearray(256)
            for slot, (byte, _) in enumerate(pairs, 1):
                self.bytes[byte] = slot
        else:
            self.layout, self.bytes, self.children = 256, bytearray(), [None] * 256
            for byte, child in pairs:
                self.children[byte] = child

    def items(self) -> Iterator[tuple[int, Node]]:
        """Children with their bytes."""
        if self.layout == 256:
            return ((byte, child) for byte, child in enumerate(self.children) if child)
        if self.layout == _INDEXED_LAYOUT:
            return ((byte, self.children[slot - 1]) for byte, slot in enumerate(self.bytes) if slot)
        return zip(self.bytes, self.children)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, conversation: int) -> None:
    """File ``conversation`` under ``key``."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            child = Node(key[at + 1 :])
            node.put(key[at], child)
            node, at = child, len(key)
            break
        rest = key[at + 1 :]
        same = _shared(child.skipped, rest)
        if same < len(child.skipped):
            upper = Node(child.skipped[:same])
            upper.put(child.skipped[same], child)
            child.skipped = child.skipped[same + 1 :]
            node.put(key[at], upper)
            child = upper
        node, at = child, at + 1 + same
    node.members += 1
    node.smallest = conversation if node.smallest is None else min(node.smallest, conversation)


class _Visit:
    """A radix node on the walk: its path, how much of it other trees may share, and sums over the
    complete nodes below."""

    __slots__ = ("node", "above", "start", "path", "edge", "convs", "smallest", "children", "leaves", "saved")

    def __init__(self, node: Node, above: _Visit | None, path: bytes, edge: int):
        self.node, self.above, self.path, self.edge = node, above, path, edge
        self.start = len(above.path) if above else -1
        self.convs, self.smallest = node.members, node.smallest
        self.children = self.leaves = self.saved = 0


_ROW = {
    "conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
    "n_leaves": "long", "saved_tokens": "long", "text_bytes": "long",
    # Digests of the key of a node on an edge, of a parent on an edge, and of a node where conversations end.
    "edge_key": "binary", "parent_key": "binary", "ends_key": "binary",
}


def _digest(key: bytes) -> bytes:
    return hashlib.md5(key, usedforsecurity=False).digest()


def _text_bytes(path: bytes, end: int) -> int:
    """UTF-8 bytes of the text of the turn whose id ends at ``end``; none for the root."""
    return int.from_bytes(path[end - TURN_BYTES : end - TURN_BYTES + _LENGTH_BYTES]) if end else 0


def tree_rows(root: Node, first: bytes, last: bytes) -> list[dict]:
    """One row for each depth of the tree that ends a turn; ``first`` and ``last`` are its outer keys.

    Nodes on the way to an outer key count only complete nodes off that way: the rest is added
    across trees.
    """
    visits = [_Visit(root, None, b"", 0)]
    for visit in visits:
        for byte, child in visit.node.items():
            path = visit.path + bytes([byte]) + child.skipped
            on_edge = visit.edge == len(visit.path)
            visits.append(_Visit(child, visit, path, max(_shared(path, first), _shared(path, last)) if on_edge else visit.edge))

    rows, parents = [], []
    for visit in reversed(visits):
        for depth in range(len(visit.path) // TURN_BYTES, visit.start // TURN_BYTES, -1):
            end = depth * TURN_BYTES
            size = _text_bytes(visit.path, end)
            on_edge = end <= visit.edge
            if not on_edge:
                visit.leaves = visit.leaves or 1
                visit.saved += (visit.convs - 1) * size
            row = dict.fromkeys(_ROW) | {
                "conv_id": visit.smallest, "depth": depth, "n_convs": visit.convs, "n_children": visit.children,
                "n_leaves": visit.leaves, "saved_tokens": visit.saved, "text_bytes": size,
            }
            if on_edge:
                row["edge_key"] = _digest(visit.path[:end])
            if visit.node.members and end == len(visit.path):
                row["ends_key"] = _digest(visit.path)
            if depth and end - TURN_BYTES <= visit.edge:
                row["parent_key"] = _digest(visit.path[: end - TURN_BYTES])
            elif depth:
                parents.append((row, visit, end - TURN_BYTES))
            rows.append(row)
            visit.children, visit.leaves, visit.saved = (0, 0, 0) if on_edge else (1, visit.leaves, visit.saved)
        above = visit.above
        if above:
            above.convs += visit.convs
            above.smallest = visit.smallest if above.smallest is None else min(above.smallest, visit.smallest)
            above.children += visit.children
            above.leaves += visit.leaves
            above.saved += visit.saved
    for row, visit, end in parents:
        while visit.start >= end:
            visit = visit.above
        row["parent_conv_id"] = visit.smallest
    return rows


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the trees of one task's keys, which arrive in order."""
    root, first, last, filed = Node(b""), None, b"", 0
    for batch in batches:
        for key, conversation in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if first is None:
                first = key
            insert(root, key, conversation)
            last = key
            filed += max(len(key), _NODE_BYTES)
            if filed >= TREE_BYTES:
                yield from _batches(tree_rows(root, first, last))
                root, first, filed = Node(b""), None, 0
    if first is not None:
        yield from _batches(tree_rows(root, first, last))


def _batches(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in _ROW.items()])
    for start in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[start : start + 10_000], schema)


def _completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edge nodes with what lies below them on the edges, which is added from the deepest up."""
    nodes = {row["edge_key"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["text_bytes"]
        parent = nodes.get(row["parent_key"])
        if parent:
            row["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    yield from _batches(list(nodes.values()))


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    length = F.lpad(F.hex(F.octet_length(text)), 2 * _LENGTH_BYTES, "0")
    turn_id = F.concat(length, F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    in_order = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), turn_id.alias("id"))))
    keys = turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(in_order, lambda x: x["id"]), "")).alias("key")
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        keys = ids.join(keys, "conv_id", "full").withColumn("key", F.coalesce("key", F.lit(b"")))
    return keys.select("key", F.col("conv_id").cast("long").alias("conv_id"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name ids that count even where they have no turns. A node has its
    smallest conversation (``conv_id``), its ``depth`` in turns, its parent's smallest conversation,
    the numbers of conversations, children and leaves below it, ``saved_tokens``, the bytes of text
    that storing each node of the subtree once saves, and ``ends_sha256``, the digest of the
    ascending, comma-joined ids of the conversations that end there.
    """
    keys = stored(_keys(turns, conversations), "conversation-keys")
    in_order = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    schema = ", ".join(f"{name} {kind}" for name, kind in _ROW.items())
    rows = stored(in_order.mapInArrow(_file, schema), "prefix-rows")

    # At most two paths a tree: few rows, whose sums run from the leaves to the root.
    edges = rows.where("edge_key is not null").groupBy("edge_key", "parent_key", "depth", "text_bytes").agg(
        *[F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")],
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_key").alias("ends_key"),
    )
    edges = stored(edges.select(*_ROW).repartition(1).mapInArrow(_completed, schema), "prefix-edges")

    parents = edges.select(F.col("edge_key").alias("parent_key"), F.col("conv_id").alias("edge_parent"))
    inner = lookup_join(rows.where("edge_key is null"), parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "edge_parent")
    )
    ends = joined_sha256(
        keys.select(F.unhex(F.md5("key")).alias("ends_key"), "conv_id", F.col("conv_id").cast("string").alias("id")),
        "ends_key", ["conv_id"], "id", ",",
    )
    return inner.select(*_ROW).unionByName(edges).join(ends, "ends_key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
