"""Periodic runs of words against a plain search of every period."""

import hashlib
import random

import pytest

from tillcast.llm import word_runs


def plain_runs(words, repeats=4, shortest=6):
    n, found = len(words), {}
    for q in range(1, n // repeats + 1):
        low = 0
        while low + q < n:
            high = low
            while high + q < n and words[high] == words[high + q]:
                high += 1
            if high - low + q >= max(shortest, repeats * q):
                found.setdefault((low, high - low + q), q)  # the smallest period comes first
            low = high + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    """Words of a small alphabet with repeated stretches, nested and side by side."""
    words = []
    while len(words) < rng.randint(0, 150):
        unit = rng.choices("abcde", k=rng.choice([1, 1, 2, 3, 5, 8, 13]))
        for _ in range(rng.randint(0, 2)):
            unit = unit * rng.randint(1, 5) + rng.choices("ab", k=rng.randint(0, 2))
        words += unit * rng.choice([1, 1, 3, 4, 6]) + unit[:rng.randint(0, len(unit))]
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_match_a_plain_search(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(60)]
    got = word_runs.text_runs([[w.encode() for w in t] for t in texts])
    assert got == [plain_runs(t) for t in texts]


def test_long_runs():
    words = [b"x"] * 100_000 + [b"y"] + [b"%d" % (i % 777) for i in range(50_000)]
    assert word_runs.text_runs([[], words]) == [[], [(0, 100_000, 1), (100_001, 50_000, 777)]]


def test_report(spark):
    texts = ["no no no no  no\tno stop", None, "", " \n", "No no no no no no", "é ü é ü é ü é ü x", "a a a a a", "é ü é ü é ü é ü x"]
    rows = spark.createDataFrame([(i % 7, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, runs int")
    columns = ("n_runs", "start", "length", "period", "exponent_milli")
    got = sorted(((r.doc_id, *(r[c] for c in columns)) for r in word_runs.run_report(rows).collect()), key=str)
    none = (0, None, None, None, None)
    assert got == sorted([(0, 1, 0, 6, 1, 6000), (1, *none), (2, *none), (3, *none), (4, *none), (5, 1, 0, 8, 2, 4000),
                          (6, *none), (0, 1, 0, 8, 2, 4000)], key=str)
    digests = {r.doc_id: (r.runs_sha256, r.collapsed_sha256) for r in word_runs.run_report(rows.where("doc_id in (1, 5)")).collect()}
    assert digests == {1: (hashlib.sha256(b"").hexdigest(),) * 2,
                       5: (hashlib.sha256(b"0,8,2\n").hexdigest(), hashlib.sha256("é ü x".encode()).hexdigest())}
    assert word_runs.run_report(rows.limit(0)).count() == 0
