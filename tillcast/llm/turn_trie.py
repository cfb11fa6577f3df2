"""Shared beginnings of conversations, found with adaptive radix trees over turn ids.

Every turn gets an id of fixed width: the length of its text in bytes, big-endian, and a digest of
role and text.  A conversation is the string of its turn ids.  These keys are dealt to tasks in
order, and a task builds one radix tree after another from the next few hundred thousand turns.  Nodes grow from 4
to 16, 48 and 256 branches as needed, and paths without branches are stored as one piece.  Only
depths at the end of a turn are reported.

A beginning lies in several trees only if it begins the first or last key of each.  Those few nodes
are kept apart as border nodes, with what hangs below them summed, and are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import keep, partitions, small
from tillcast.session import ship_package

#: Bytes of a turn id, and of the text length that begins it.
WIDTH, LENGTH = 16, 4
#: Turns from which one tree is built, which bounds a task's memory.
TREE_TURNS = 1 << 18


class SortedBranches:
    """Up to 16 branches as two lists in order of their bytes; made for 4, then for 16."""

    def __init__(self):
        self.room, self.bytes, self.nodes = 4, bytearray(), []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node):
        """Add or replace a branch; returns the layout that now holds all."""
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            if self.room == 16:
                return IndexedBranches(self).put(byte, node)
            self.room = 16
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self):
        return iter(self.nodes)


class IndexedBranches:
    """Up to 48 branches in the order they came, found by an index over all bytes."""

    def __init__(self, smaller: SortedBranches):
        self.index, self.nodes = bytearray(b"\xff") * 256, list(smaller.nodes)
        for place, byte in enumerate(smaller.bytes):
            self.index[byte] = place

    def get(self, byte: int):
        place = self.index[byte]
        return self.nodes[place] if place < 255 else None

    def put(self, byte: int, node):
        place = self.index[byte]
        if place < 255:
            self.nodes[place] = node
        elif len(self.nodes) == 48:
            return DirectBranches(self).put(byte, node)
        else:
            self.index[byte] = len(self.nodes)
            self.nodes.append(node)
        return self

    def __iter__(self):
        return (self.nodes[place] for place in self.index if place < 255)


class DirectBranches:
    """A branch for every byte."""

    def __init__(self, smaller: IndexedBranches):
        self.nodes = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node):
        self.nodes[byte] = node
        return self

    def __iter__(self):
        return (node for node in self.nodes if node is not None)


class Node:
    """A node with the bytes that lead to it from its parent and the numbers of the keys that end at it."""

    __slots__ = ("path", "ends", "branches", "below")

    def __init__(self, path: bytes, ends: list[int]):
        self.path, self.ends, self.branches, self.below = path, ends, SortedBranches(), None


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings share at the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def build_tree(keys: list[bytes]) -> Node:
    """An adaptive radix tree of ``keys``; a key may begin another and may come more than once."""
    root = Node(b"", [])
    for number, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            child = node.branches.get(key[at])
            if child is None:
                child = Node(key[at:], [])
                node.branches = node.branches.put(key[at], child)
            elif not key.startswith(child.path, at):
                shared = _common(child.path, key[at:at + len(child.path)])
                middle = Node(child.path[:shared], [])
                child.path = child.path[shared:]
                middle.branches = middle.branches.put(child.path[0], child)
                node.branches = node.branches.put(key[at], middle)
                child = middle
            node, at = child, at + len(child.path)
        node.ends.append(number)
    return root


class _Below:
    """What lies at or below a place of the tree: keys, and sums over the finished turn nodes."""

    __slots__ = ("first", "last", "keys", "least", "tops", "leaves", "saved")

    def __init__(self, ends: list[int], ids: list[int], parts: list[_Below]):
        self.first = min([*ends[:1], *[p.first for p in parts]])
        self.last = max([*ends[-1:], *[p.last for p in parts]])
        self.keys = len(ends) + sum(p.keys for p in parts)
        self.least = min([*(ids[e] for e in ends), *[p.least for p in parts]])
        self.tops = [top for p in parts for top in p.tops]
        self.leaves, self.saved = sum(p.leaves for p in parts), sum(p.saved for p in parts)


def _digests(key: bytes) -> list[bytes]:
    """A digest for each of the key's beginnings, from none to all of its turns."""
    digest = hashlib.md5(usedforsecurity=False)
    out = [digest.digest()]
    for at in range(0, len(key), WIDTH):
        digest.update(key[at:at + WIDTH])
        out.append(digest.digest())
    return out


COLUMNS = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
           "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "parent": pa.binary(), "node": pa.binary(),
           "bytes": pa.int64(), "first_end": pa.int64(), "ends": pa.string(), "path": pa.list_(pa.binary())}


def tree_nodes(keys: list[bytes], ids: list[int]) -> list[dict]:
    """A row for each beginning of the sorted ``keys``, of which those of the first and last key are border nodes.

    Finished nodes right below a border node name it as ``parent``.  Border nodes have ``node`` and
    ``path``, digests of their own and of all shorter beginnings, and sum only finished nodes.
    """
    rows: list[dict] = []
    order, stack = [], [(build_tree(keys), -1, 0)]
    while stack:
        node, above, bottom = stack.pop()
        order.append((node, above, bottom))
        stack += [(child, bottom, bottom + len(child.path)) for child in node.branches]
    borders = {0: _digests(keys[0]), len(keys) - 1: _digests(keys[-1])}
    for node, above, bottom in reversed(order):
        below = node.below = _Below(node.ends, ids, [child.below for child in node.branches])
        for child in node.branches:
            child.below = None
        for at in range(bottom // WIDTH * WIDTH, above, -WIDTH):
            key, depth, ends = keys[below.first], at // WIDTH, node.ends if at == bottom else []
            size = int.from_bytes(key[at - WIDTH:at - WIDTH + LENGTH], "big") if at else 0
            text = ",".join(str(ids[e]) for e in ends)
            row = {"conv_id": below.least, "depth": depth, "n_convs": below.keys, "n_children": len(below.tops)}
            border = borders.get(0 if below.first == 0 else below.last)
            if border:
                row |= {"node": border[depth], "path": border[:depth + 1], "bytes": size, "n_leaves": below.leaves, "saved_tokens": below.saved,
                        "first_end": ids[ends[0]] if ends else None, "ends": text if ends else None}
                for top in below.tops:
                    rows[top]["parent"] = border[depth]
                below.tops, below.leaves, below.saved = [], 0, 0
            else:
                below.leaves = max(1, below.leaves)
                below.saved += (below.keys - 1) * size
                row |= {"n_leaves": below.leaves, "saved_tokens": below.saved, "ends_sha256": hashlib.sha256(text.encode()).hexdigest()}
                for top in below.tops:
                    rows[top]["parent_conv_id"] = below.least
                below.tops = [len(rows)]
            rows.append(row)
    return rows


def gather_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id and ``turns``, structs of role and text in order of turn, null first.

    Null roles and texts become empty.  Turns of one number are ordered by role and text.  Rows
    without an id are left out.  A conversation must fit in one row.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    turns = rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select(id_col, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _turn_id(turn):
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.concat(F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH, "0"),
                    F.substring(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), 1, 2 * (WIDTH - LENGTH)))


def shared_beginnings(convs: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``convs`` has an integer id and ``turns``, an array of structs of role and text, which may be
    null or empty; null roles and texts count as empty, and rows without an id are left out.

    - ``conv_id``, ``depth``: the smallest id of the conversations that begin so, and the number of turns
    - ``parent_conv_id``: ``conv_id`` of the beginning that is one turn shorter, null for the empty one
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so, beginnings one turn longer,
      and beginnings at or below this one that none continues
    - ``saved_tokens``: bytes of text that storing each turn of this subtree once would save
    - ``ends_sha256``: digest of the ascending ids of the conversations that end here, joined by commas
    """
    spark = convs.sparkSession
    ship_package(spark)
    key = F.unhex(F.array_join(F.transform(F.coalesce(F.col(turns_col), F.array()), _turn_id), ""))
    keyed = convs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), key.alias("key"))

    def build(batches):
        keys, ids, turns = [], [], 0
        for batch in batches:
            for one, conv in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(), strict=True):
                keys.append(one)
                ids.append(conv)
                turns += 1 + len(one) // WIDTH
                if turns >= TREE_TURNS:
                    yield from _batches(tree_nodes(keys, ids))
                    keys, ids, turns = [], [], 0
        if keys:
            yield from _batches(tree_nodes(keys, ids))

    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary", pa.list_(pa.binary()): "array<binary>"}
    schema = ", ".join(f"{name} {names[kind]}" for name, kind in COLUMNS.items())
    nodes = keep(keyed.repartitionByRange(partitions(spark), "key", "id").sortWithinPartitions("key", "id").mapInArrow(build, schema))
    return _join_trees(nodes)


def _batches(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(COLUMNS.items()))
    for at in range(0, len(rows), 1 << 14):
        yield pa.RecordBatch.from_pylist(rows[at:at + (1 << 14)], schema)


def _join_trees(nodes: DataFrame) -> DataFrame:
    """Add up border nodes that lie in several trees and complete the finished nodes below them."""
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    pieces = nodes.where("node IS NOT NULL")
    borders = keep(pieces.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("path").alias("path"), F.first("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    above = F.when(F.col("depth") > 0, F.get("path", (F.col("depth") - 1).cast("int")))
    longer = borders.select(above.alias("node")).where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("borders"))
    borders = keep(borders.join(longer, "node", "left").select(
        "node", "depth", "path", above.alias("parent"), "conv_id", "n_convs", (F.col("n_children") + F.coalesce("borders", F.lit(0))).alias("n_children"),
        "n_leaves", (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")))
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves"))
    sums = borders.select(F.explode("path").alias("node"), leaf.alias("leaves"), "saved_tokens").groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = small(borders.select(F.col("node").alias("parent"), F.col("conv_id").alias("least")))
    whole = (borders.drop("n_leaves", "saved_tokens").join(sums, "node").join(_end_digests(pieces), "node", "left").join(parents, "parent", "left")
             .withColumn("parent_conv_id", F.col("least")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    finished = nodes.where("node IS NULL").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "least"))
    return finished.select(out).union(whole.select(out))


def _end_digests(pieces: DataFrame) -> DataFrame:
    """Per node, the digest of its lists of ids joined in order, read piece by piece."""
    def digest(batches):
        node, running = None, None
        for batch in batches:
            done = []
            for one, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if one == node:
                    running.update(b",")
                else:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = one, hashlib.sha256()
                running.update(ends.encode())
            yield rows(done)
        if running:
            yield rows([(node, running.hexdigest())])

    def rows(done):
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])

    ends = pieces.where("ends IS NOT NULL").select("node", "first_end", "ends")
    return ends.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(digest, "node binary, ends_sha256 string")
