"""The text jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import similar_texts as texts
from tillcast.llm import (cross_entropy, decontamination, disclosure, importance_sampling, inner_products, license_scan, source_mixing, toxicity,
                          url_filter, vector_links)
from tillcast.llm.tables import read


def text_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85% of their four-word shingles."""
    return texts.similar_texts(read(spark, folder, "documents"), size=4, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from each document."""
    return source_mixing.mix_sources(read(spark, folder, "documents"), weights=(1, 2, 3), most_copies=3)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to allow or block by their URL."""
    return url_filter.judge_urls(read(spark, folder, "pages"), block=("net/", "example.com/de/"),
                                 allow=("example.net/en/", "org/fr/"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, folder, "labels")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, verbatim or re-parameterised."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of its spans, and all spans with revealing terms."""
    names = F.array(*[F.lit(k) for k in (*disclosure.PATTERNS, "term", "general-term")])

    def digest(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    found = disclosure.find_disclosures(read(spark, folder, "documents"))

    def count(place, kind):
        return F.size(F.filter("base", lambda s: s["kind"] == place)).cast("long").alias(f"n_{kind}")

    counts = [count(place, kind) for place, kind in enumerate(disclosure.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(digest(F.col("base")), 256).alias("base_sha256"),
                        digest(F.array_sort(F.concat("base", "terms"))).alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def _good_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of four fifths of all documents that favours those like the good ones."""
    return importance_sampling.importance_sample(read(spark, folder, "documents"), _good_ids(spark, folder), share=0.8)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of the good documents predicts each document than one of all."""
    return cross_entropy.score_texts(read(spark, folder, "documents"), _good_ids(spark, folder))


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label, at a cosine of 0.93 or more."""
    return vector_links.similar_vectors(read(spark, folder, "embeddings"), cosine=0.93)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document names, with how sure the least certain notice is."""
    found = license_scan.scan_licenses(read(spark, folder, "documents"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"),
                        F.size("notices").alias("n_notices"), F.array_min("notices.probability").alias("least_probability"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth one."""
    rows = read(spark, folder, "embeddings")
    return inner_products.top_products(rows, rows.where("vec_id % 100 = 0"), k=10, scale=1024)
