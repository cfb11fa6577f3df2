"""The whole corpus pipeline on small tables built here."""

import random

import corpus_pipeline

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "rn lt nd sk mp st rk ng".split()]


def test_pipeline_keeps_clean_documents_and_mends_or_drops_the_rest(spark, tmp_path):
    rng = random.Random(11)

    def text(extra=()):
        words = rng.choices(WORDS, k=60) + list(extra)
        rng.shuffle(words)
        return " ".join(words)

    item = "a train with 20 wagons leaves the old town at noon for the coast"
    # made-up insults, and a made-up address
    texts = [text() for _ in range(600)] + [text(["grumfolk", "zilch", "grumfolk"]) for _ in range(200)]
    labels = [(i, int(i >= 600), 0) for i in range(800)]
    texts += [texts[0], texts[1] + " more", f"{text()} {item.replace('20', '35')} {text()}", f"{text()} write to zed@example.com {text()}", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], (None, text(), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    docs, columns = spark.read.parquet(f"{tmp_path}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        columns = columns or docs.columns
        assert docs.columns[:5] == columns
        kept[name] = docs.select("doc_id", "text", "n_chars").collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert not ids["toxicity"] & set(range(600, 800)) and ids["toxicity"] >= {*range(600), *range(800, 806), None}
    assert ids["toxicity"] - ids["near_copies"] == {800, 801} and len(kept["near_copies"]) == len(ids["near_copies"])
    assert ids["near_copies"] - ids["benchmark_leaks"] == {802}
    mended = {r.doc_id: r for r in kept["personal_data"]}
    assert ids["personal_data"] == ids["benchmark_leaks"] and " [EMAIL] " in mended[803].text and mended[803].n_chars == len(mended[803].text)
    assert all(mended[i].text == texts[i] for i in range(600))
    assert ids["source_mix"] <= ids["personal_data"] and all(r.text for r in kept["source_mix"])
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == ids["source_mix"]
