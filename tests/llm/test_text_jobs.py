"""The text jobs on rows built here, against plain versions of the same rules."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillcast.llm import (cross_entropy, decontamination, disclosure, importance_sampling, license_scan, similar_texts, source_mixing,
                          toxicity, url_filter, vector_links)
from tillcast.llm import words as W
from tillcast.llm.graph import connected_components

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()
DOCS = "doc_id long, text string, source string, shared string, _id int"  # the last two clash with inner names


def made_up(n, seed=1, words=WORDS, most=60):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(5, most))) for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in enumerate(texts)], DOCS)


def roots(ids, pairs):
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_words_match_a_plain_split():
    texts = ["The cat\tsat", None, "", "  ", "the CAT sat", "été " * 3, "x" * (W.PIECE + 5) + " the cat", "a b"]
    hashes, offsets = W.hash_words(pa.array(texts))
    assert list(np.diff(offsets)) == [3, 0, 0, 0, 3, 3, 3, 1]
    assert (hashes[:3] == hashes[3:6]).all() and (hashes[10:12] == hashes[:2]).all()
    assert len(set(hashes.tolist())) == 3 + 1 + 1 + 1


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (5, 5), (4, None)] + [(100 + i, 101 + i) for i in range(40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8} | {100 + i: 100 for i in range(41)}


@pytest.mark.parametrize("frequent", [{}, {"frequent_share": 0.05, "frequent_least": 2, "paired_up_to": 30}])
def test_similar_texts_match_all_pairs(spark, frequent):
    base = made_up(25, 2)
    texts = [*base, *base[:5], None, "", " \n", "oak", "OAK", "pine yew", "yew pine"]
    for t in base:  # near copies on both sides of the threshold
        w = t.split()
        texts += [" ".join([*w, "new"]), " ".join([*w[:len(w) // 2], "other", *w[len(w) // 2:]]), " ".join(w[1:])]
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for i, t in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    rows = similar_texts.similar_texts(docs(spark, texts), **frequent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_pages_of_reused_paragraphs_form_small_groups(spark):
    # each paragraph stands on about four pages; all pages hang together, none are near copies
    def largest(pages):
        rng = random.Random(pages)
        paragraphs = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(20)) for _ in range(pages)]
        texts = docs(spark, [" ".join(rng.sample(paragraphs, 4)) for _ in range(pages)])
        found = similar_texts.similar_texts(texts)
        assert found.where("component_id <> doc_id").isEmpty()
        rows = texts.select("doc_id", F.explode(F.split("text", " ")).alias("sign")).distinct().withColumnRenamed("doc_id", "id")
        return max(r["count"] for r in similar_texts.candidate_groups(rows).groupBy("hub").count().collect())

    assert largest(300) < 50 and largest(1200) < 50


def test_one_per_class_keeps_one_and_all_that_differ(spark):
    texts = ["oak elm fir pine yew ash"] * 3 + ["larch maple rowan"] + [None, ""]
    twice = docs(spark, texts).union(docs(spark, texts).where("doc_id = 3"))
    assert sorted(r.doc_id for r in similar_texts.one_per_class(twice).collect()) == [0, 3, 4, 5]
    assert similar_texts.one_per_class(twice.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.15).tolist(), i % 2) for i in range(300)]
    rows += [(400, None, 1), (401, [], 1), (402, [0.0] * 8, 1), (403, [float("nan")] * 8, 1), (404, [None] * 8, 1), (405, rows[0][1], None), (406, [1.0, 2.0], 0)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:300]}
    links = [(a, b) for a, b in itertools.combinations(units, 2) if a % 2 == b % 2 and units[a] @ units[b] >= 0.93]
    want, count = roots([r[0] for r in rows], links), dict.fromkeys([r[0] for r in rows], 0)
    for pair in links:
        for i in pair:
            count[i] += 1
    assert 0 < len(links) < 5000
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.similar_vectors(frame).collect()}
    assert got == {i: (count[i], want[i], want[i] == i) for i in want}


def test_mix_comes_near_each_target(spark):
    texts = [*made_up(300, 5), None, "", " "]
    frame = docs(spark, texts)
    rows = source_mixing.mix_sources(frame).join(frame.select("doc_id", "source"), "doc_id").collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] if r["size"] else r.taken == 0 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1e-6
    assert sorted(r.taken for r in source_mixing.mix_sources(frame).collect()) == sorted(r.taken for r in rows)
    assert source_mixing.mix_sources(frame.limit(0)).count() == 0
    taken = source_mixing.take_mix(frame).collect()
    assert {r.doc_id: r.copies for r in taken} == {r.doc_id: r.copies for r in rows if r.copies} and taken[0]._id == 1


def test_mix_draws_preferred_documents_more_often(spark):
    frame = docs(spark, made_up(3000, 5)).where("source = 's0'").drop("source").withColumn("source", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b"))
    rows = source_mixing.mix_sources(frame, weights=(1, 3)).join(frame, "doc_id").where("source = 'a'").collect()  # half of a source's words
    assert np.mean([r["size"] for r in rows if r.taken]) > np.mean([r["size"] for r in rows if not r.taken])
    liked = frame.withColumn("liking", F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, 9.0).otherwise(1.0))
    rows = source_mixing.mix_sources(liked, weights=(1, 3), preference_col="liking").join(liked, "doc_id").where("source = 'a'").collect()
    share = {x: np.mean([r.taken > 0 for r in rows if r.liking == x]) for x in (1.0, 9.0)}
    # odds of 9 to 1, and half of all words taken
    assert share[9.0] > 0.7 and share[1.0] < 0.5 and abs(sum(r.taken for r in rows) - rows[0].target) <= 0.02 * rows[0].target


# made-up addresses and numbers, whole and broken
PIECES = ["a@b.co", "_x@y.org", "1.2.3.4", "300.1.1.1", "001.02.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (499) 555-6503",
          "+49", "a.b%@c-d.e.f.", "@", "é", "𝒳", " ", "\n", ".", "-", "5", "00", "+"]


def test_personal_data_matches_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+",
             "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in match.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(800)] + [None, "a@b.co " * 3000]
    found = disclosure.add_personal_data(docs(spark, texts), "text").select("doc_id", "base").collect()
    for row in found:
        want = sorted((m.start(), k, m.end(), m[0]) for k, (kind, p) in enumerate(plain.items()) for m in re.finditer(p, texts[row.doc_id] or "") if valid(kind, m[0]))
        assert [tuple(s) for s in row.base] == want


def test_terms_that_reveal_an_entity_are_taken_out(spark):
    # a made-up nickname that turns up only beside one made-up address, in different contexts
    near = [f"{a} {b} zorblax mail zed@example.com {c}" for a, b, c in zip(WORDS, WORDS[3:], WORDS[5:], strict=False)][:6]
    frame = docs(spark, [*near, *made_up(600, 8), None, ""])
    rows = {r.doc_id: r.text for r in disclosure.sanitise(frame).collect()}
    assert all("zorblax" not in rows[i] and "[EMAIL]" in rows[i] and WORDS[i] in rows[i] for i in range(6))
    assert rows[606] is None and rows[10] == frame.where("doc_id = 10").first().text
    spans = [r.terms for r in disclosure.find_disclosures(frame).where("doc_id < 6").collect()]
    assert all([s.value for s in x if s.value == "zorblax"] for x in spans)


def test_terms_in_copied_texts_are_taken_out(spark):
    # a made-up nickname beside a made-up address, each text four times
    near = [f"{a} {b} zorblax mail zed@example.com {a}" for a, b in zip(WORDS[:4], WORDS[3:7], strict=True)]
    rows = disclosure.sanitise(docs(spark, [*near * 4, *made_up(1500, 8)])).where("doc_id < 16").collect()
    assert len(rows) == 16 and not any("zorblax" in r.text for r in rows)


def test_placeholders_stay_whole_where_their_words_reveal(spark):
    # made-up addresses; "email" and "term" turn up only beside one of them
    near = [f"{a} {b} email term zed@example.com {a}" for a, b in zip(WORDS[:4], WORDS[3:7], strict=True)]
    rows = disclosure.sanitise(docs(spark, [*near, *made_up(600, 8)])).where("doc_id < 4").collect()
    assert {r.text.split()[-2] for r in rows} == {"[EMAIL]"} and not any("email" in r.text or "term" in r.text for r in rows)


def test_all_mentions_of_a_text_count(spark):
    # a made-up nickname beside a made-up address; the first text quotes all others
    near = [f"{a} {b} zorblax mail zed@example.com {a}" for a, b in zip(WORDS[:3], WORDS[3:6], strict=True)]
    rows = disclosure.sanitise(docs(spark, [" ".join(near), *near, *made_up(600, 8)])).where("doc_id < 4").collect()
    assert len(rows) == 4 and not any("zorblax" in r.text for r in rows)


def test_revealing_terms_go_from_texts_without_the_entity(spark):
    # a made-up nickname beside a made-up address, and once alone
    near = [f"{a} {b} zorblax mail zed@example.com {a}" for a, b in zip(WORDS[:4], WORDS[3:7], strict=True)]
    rows = disclosure.sanitise(docs(spark, ["oak Zorblax elm", *near, *made_up(600, 8)])).where("doc_id < 5").collect()
    assert len(rows) == 5 and not any("zorblax" in r.text.lower() for r in rows)


def test_leaks_verbatim_and_with_other_values(spark):
    items = spark.createDataFrame([(1, "If John has 12 apples and eats 3 apples of them, how many apples has John today?"), (2, "too short"), (3, None),
                                   (4, "exactly seven words stand in this item")], "item_id long, text string")
    texts = ["So. If Mary has 40.5 apples and eats 7 apples of them, how many apples has Mary today? Yes", "IF JOHN HAS 12 APPLES AND EATS 3 APPLES OF THEM, HOW MANY",
             "and eats 7 apples of them, how many pears has Mary today", "x exactly seven words stand in this item y", None, "", *made_up(20)]
    got = {r.doc_id: r["items"] for r in decontamination.find_leaks(docs(spark, texts), items, most_windows=5).where("contaminated").collect()}
    assert got == {0: [1], 1: [1], 3: [4]}
    # the same number twice in the item, different ones in the text
    same = spark.createDataFrame([(1, "add 5 to x then take 5 from it and say what is left over")], "item_id long, text string")
    other = docs(spark, ["add 6 to x then take 7 from it and", "add 6 to x then take 6 from it and"])
    assert [r.contaminated for r in decontamination.find_leaks(other, same).orderBy("doc_id").collect()] == [False, True]


def test_leaks_with_other_names_that_begin_sentences(spark):
    items = spark.createDataFrame([(1, "Tom has 5 apples. Tom buys 3 apples. Tom eats 2 apples. How many apples are left?"),
                                   (2, "Tom sold 5 pears to his aunt")], "item_id long, text string")
    texts = ["Anna has 6 apples. Anna buys 4 apples. Anna eats 1 apples. How many apples are left?", "So it was. Anna sold 7 pears to his aunt",
             "Anna has 6 apples. Ben buys 4 apples. Anna eats 1 apples.", *made_up(20)]
    got = {r.doc_id: r["items"] for r in decontamination.find_leaks(docs(spark, texts), items).where("contaminated").collect()}
    assert got == {0: [1], 1: [2]}


def test_leaks_of_mostly_numbers_are_found_verbatim(spark):
    items = spark.createDataFrame([(1, "3 6 9 12 15 18 21 24 27 30 33 and so on"), (2, "17 + 25 * 3 - 48 / 6 = 84")], "item_id long, text string")
    texts = ["so 3 6 9 12 15 18 21 24 27 30 33", "4 8 12 16 20 24 28 32 36 40 44 and", "is 17 + 25 * 3 - 48 / 6 = 84 right", "is 18 + 25 * 3 - 48 / 6 = 85 right"]
    got = {r.doc_id: r["items"] for r in decontamination.find_leaks(docs(spark, texts), items).where("contaminated").collect()}
    assert got == {0: [1], 2: [2]}


def test_short_benchmark_items_are_found_as_whole_lines(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "2 + 2 = ?"), (3, "one\ntwo")], "item_id long, text string")
    texts = ["oak elm\n who wrote hamlet\nfir", "She asked who wrote Hamlet and left", "Who wrote Macbeth?", "2 + 2 =", "2 + 3 =", "One two", "one\ntwo\nthree",
             "oak " * 1_500_000 + "\nWho wrote Hamlet?\n" + "Who wrote Hamlet again " * 300_000]
    got = {r.doc_id: (r["items"], r.windows) for r in decontamination.find_leaks(docs(spark, texts), items).where("contaminated").collect()}
    assert got == {0: ([1], 1), 3: ([2], 1), 5: ([3], 1), 7: ([1], 1)}


def test_leaks_name_all_items_with_a_window(spark):
    items = spark.createDataFrame([(i, f"a train with {i + 20} wagons leaves the old town at noon for the coast") for i in (3, 7)], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, ["a train with 27 wagons leaves the old town at noon"]), items).collect()
    assert [(r["items"], r.windows) for r in found] == [([3, 7], 2)]


def test_toxicity_learns_pairs_of_terms(spark):
    # made-up words: "grum" is harmful only next to "folk"
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(1500):
        extra = [[], ["grum"], ["folk"], ["grum", "folk"]][i % 4]
        texts.append(" ".join(rng.sample(WORDS + extra, k=len(WORDS) + len(extra))))
        labels.append((i, int(i % 4 == 3)))
    frame, marks = docs(spark, [*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, marks)).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 1502
    tested = [r for r in scored if r.held_out and r.doc_id < 1500]
    assert len(tested) > 200 and np.mean([r.predicted == int(r.doc_id % 4 == 3) for r in tested]) > 0.98
    assert toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, marks.limit(0))).where("score > 0.01").count() == 0


def test_samples_and_scores_favour_the_target(spark):
    texts = made_up(300, 9) + made_up(100, 10, ["qua", "zil", "vex", "oak"]) + [None, ""]
    frame = docs(spark, texts)
    good = spark.range(200).toDF("doc_id")
    sample = importance_sampling.importance_sample(frame, good, share=0.75).collect()
    assert sum(r.sampled for r in sample) == round(0.75 * len(texts))
    assert sum(r.sampled for r in sample if r.doc_id < 300) > 290
    scores = {r.doc_id: r for r in cross_entropy.score_texts(frame, good).collect()}
    assert scores[400].score == scores[401].score == 0 and scores[0].n_words == len(texts[0].split())
    assert np.mean([scores[i].score for i in range(200, 300)]) + 0.5 < np.mean([scores[i].score for i in range(300, 400)])


def test_rare_words_count_in_a_large_corpus(spark):
    # eight million common words, and two made-up words that occur five times each, one of them in target texts
    common = spark.range(100, 200).select(F.col("id").alias("doc_id"), F.expr("repeat('oak elm ', 40000)").alias("text"))
    rare = spark.createDataFrame([(i, "oak zorb elm" if i < 5 else "oak quix elm") for i in range(10)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in cross_entropy.score_texts(common.union(rare), spark.range(4)).where("doc_id < 10").collect()}
    assert scores[4] < scores[5] - 0.1


def test_license_notices(spark):
    texts = ["oak elm\nReleased under the MIT License.\nfir", "He studied at MIT for years under the general public.", None, "",
             "x y z Licensed under the Apache License, Version 2.0. more words here", "Licensed under CC BY-NC 4.0.\n\nLicensed under CC BY 4.0.", *made_up(50)]
    rows = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in license_scan.scan_licenses(docs(spark, texts)).collect()}
    assert rows[0] == [(1, "MIT")] and rows[4] == [(0, "Apache-2.0")] and rows[5] == [(0, "CC-BY-NC"), (2, "CC-BY")]
    assert not any(v for k, v in rows.items() if k not in (0, 4, 5))


def test_related_licenses_are_told_apart(spark):
    want = {"Licensed under the GNU Lesser General Public License, version 3.": "LGPL", "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL",
            "This work is licensed under the GNU General Public License, version 3.": "GPL", "Licensed under the Eclipse Public License 2.0.": "EPL",
            "Licensed under the Mozilla Public License 2.0.": "MPL-2.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND", "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
            "Licensed under CC BY 4.0.": "CC-BY", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC", "This code is not released under the MIT License.": None,
            "This is not free. Released under the MIT License.": "MIT"}
    rows = license_scan.scan_licenses(docs(spark, [*want, *made_up(50)])).where(F.col("doc_id") < len(want)).orderBy("doc_id").collect()
    assert [[n.family for n in r.notices] for r in rows] == [[f] if f else [] for f in want.values()]


def test_license_notices_wrapped_over_lines(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    gpl = """you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation"""
    texts = [bsd, f"oak elm\nfir yew\n{gpl}\noak\n\nelm", bsd.replace("\n", "\n\n"), *made_up(50)]
    rows = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in license_scan.scan_licenses(docs(spark, texts)).collect()}
    assert rows[0] == [(0, "BSD")] and rows[1] == [(2, "GPL")] and not any(v for k, v in rows.items() if k > 1)


def test_url_verdicts(spark):
    want = {"http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://a.net/x?y#z": ("a.net", "/x", "net/", "block"),
            "http://net": ("net", "", None, "allow"), "https://casino.org/a": ("casino.org", "/a", None, "block"), "https://casinos.org/a": ("casinos.org", "/a", None, "allow"),
            "https://free.org/free": ("free.org", "/free", None, "allow"), "https://free-bets.org/": ("free-bets.org", "/", None, "block"),
            "https://bank.com/loans/loan-calculator": ("bank.com", "/loans/loan-calculator", None, "allow"),
            "https://adult-x.org/a": ("adult-x.org", "/a", None, "block"),
            "https://county.gov/adult-education": ("county.gov", "/adult-education", None, "allow"), "https://mail.org/free-anti-spam": ("mail.org", "/free-anti-spam", None, "allow"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    frame = spark.createDataFrame([(i, u, "h") for i, u in enumerate(want)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(frame, block=["net/"], allow=["example.net/en/"]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(want.values())
