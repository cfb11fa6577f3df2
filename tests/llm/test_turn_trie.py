"""Shared beginnings of conversations against plain counts of every beginning."""

import hashlib
import random

import pytest

from tillcast.llm import turn_trie

NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_nodes(convs):
    members = {}
    for conv, turns in convs:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns)))
    rows = []
    for start, held in members.items():
        below = [b for b in members if b[:len(start)] == start]
        childless = [b for b in below if not any(len(c) == len(b) + 1 and c[:-1] == b for c in members)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        ends = ",".join(str(c) for c in sorted(c for c, n in held if n == len(start)))
        rows.append((min(c for c, _ in held), len(start), min(c for c, _ in members[start[:-1]]) if start else None, len(held),
                     sum(len(b) == len(start) + 1 for b in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(seed, n=250):
    """Invented chats with few different turns, so that many begin alike, and one chat that is very common."""
    rng = random.Random(seed)
    convs = []
    for conv in rng.sample(range(10 * n), n):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None, "go on", f"only {conv}"])) for _ in range(rng.randint(0, 5))]
        convs.append((conv, [("user", "hello"), ("assistant", "hello!")] if rng.random() < 0.3 else turns or None))
    return convs


@pytest.mark.parametrize("turns", [5, 40, 1 << 18])
def test_nodes_match_plain_counts(spark, monkeypatch, turns):
    monkeypatch.setattr(turn_trie, "TREE_TURNS", turns)
    convs = made_up_conversations(turns)
    rows = spark.createDataFrame([(c, t, b"clash") for c, t in convs] + [(None, [("user", "x")], b"")],
                                 "conv_id long, turns array<struct<role: string, text: string>>, node binary")
    # fewer turns a tree put more of them on borders; workers get the patched number with the function
    got = turn_trie.shared_beginnings(rows)
    assert got.columns == NAMES
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_nodes(convs)
    assert turn_trie.shared_beginnings(rows.limit(0)).count() == 0


def test_small_trees_match_plain_counts():
    """Trees of a few keys each, so that most nodes lie on borders."""
    keys = sorted(bytes(random.Random(i).choices(range(256), k=turn_trie.WIDTH)) for i in range(300))
    root = turn_trie.build_tree(keys)
    assert [bytes(k) for k in _keys(root, b"")] == keys
    assert isinstance(root.branches, turn_trie.DirectBranches)


def _keys(node, above):
    path = above + node.path
    for _ in node.ends:
        yield path
    for child in node.branches:
        yield from _keys(child, path)


def test_gather_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, "b"), (2, 0, "user", None), (None, 0, "user", "lost")]
    got = turn_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {1: [("user", "a"), ("", "b"), ("user", "c")], 2: [("user", "")]}
