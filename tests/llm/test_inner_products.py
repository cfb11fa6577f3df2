"""Highest inner products against a full comparison in Python's whole numbers."""

import math

import numpy as np
import pytest

from tillcast.llm import inner_products as I


def plain_best(rows, asked, k):
    def score(a, b):
        return max(1 - 2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(a, b, strict=True))))

    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    best = []
    for q in whole:
        if q in asked:
            scores = sorted((-score(whole[q], v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            best += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(best)


@pytest.mark.parametrize("block", [1 << 19, 256])
def test_top_products_match_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(I, "BLOCK", block)
    monkeypatch.setattr(I, "CHUNK", 32)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(size=(400, 1)) * [4, 3, 2, 1, 0.2, 0.1, 0.1, 0.1]
    vectors[100:160] = vectors[7]  # ties
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(2000), vectors)]
    rows += [(2001, None), (2002, [1.0, None] * 4), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8), (2005, []), (2006, [0.0] * 8),
             (2007, [0.5, 0.25]), (2008, [1.5, -2.0]), (2010, [1e12] * 8), (2011, [1e5] * 8)]
    asked = {i for i, _ in rows if i % 5 == 0 or i > 2000}
    schema = "vec_id long, embedding array<double>, score string, id int"
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in [*rows, rows[3], (None, [1.0] * 8)]], schema)
    got = I.top_products(table, table.where("vec_id % 5 = 0 OR vec_id > 2000"), k=10)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_best(rows, asked, 10)


def test_products_beyond_64_bits_are_cut():
    a = np.array([[2.0 ** 40, 1], [-(2.0 ** 40), 3]])
    assert I.products(a, a, 2.0 ** 81).tolist() == [[2 ** 63 - 1, -2 ** 63 + 1], [-2 ** 63 + 1, 2 ** 63 - 1]]


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert I.top_products(none, none).count() == 0
