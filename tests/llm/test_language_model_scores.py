"""Cross-entropy differences against a plain bigram model that leaves each text out."""

import math
import random
from collections import Counter

import pytest

from tillcast.llm import cross_entropy


def plain_scores(texts, target):
    split = [(t or "").lower().split() for t in texts]
    total = Counter(w for words in split for w in words)
    coded = [[w if total[w] >= cross_entropy.LEAST_COUNT else "<other>" for w in words] for words in split]
    size = sum(n >= cross_entropy.LEAST_COUNT for n in total.values())
    scores = []
    for own, words in enumerate(coded):
        losses = []
        for members in (range(len(texts)), target):
            others = [coded[i] for i in members if i != own]
            single = Counter(w for o in others for w in o)
            pairs = Counter(p for o in others for p in zip(["<start>", *o], o))
            all_words, loss = sum(single.values()), 0.0
            for before, word in zip(["<start>", *words], words):
                p = (single[word] + 1) / (all_words + size + 2)
                context = len(others) if before == "<start>" else single[before]
                loss -= math.log((pairs[before, word] + cross_entropy.BACKOFF * p) / (max(context, pairs[before, word]) + cross_entropy.BACKOFF))
            losses.append(loss)
        scores.append((len(words), (losses[1] - losses[0]) / max(1, len(words))))
    return scores


@pytest.mark.parametrize("slice_bytes", [40, 8 << 20])
def test_scores_match_a_plain_model(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(cross_entropy, "SLICE", slice_bytes)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(30)], k=rng.randint(1, 25)) + [f"only{i}"] * (i % 3)) for i in range(50)]
    texts += [None, "", " \n", texts[0], texts[0]]
    target = [i for i in range(len(texts)) if i % 4 == 0]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    ids = spark.createDataFrame([(i,) for i in [*target, target[0], None]], "doc_id long")
    got = {r.doc_id: (r.n_words, r.score) for r in cross_entropy.score_texts(docs, ids).collect()}
    want = plain_scores(texts, target)
    assert [got[i][0] for i in range(len(texts))] == [n for n, _ in want]
    assert [got[i][1] for i in range(len(texts))] == pytest.approx([s for _, s in want])
    assert cross_entropy.score_texts(docs.limit(0), ids).count() == 0
