"""Turn raw documents into a training mix, stage by stage.

Toxic documents go, one document of each class of similar ones stays, documents with benchmark
passages go, personal data is sanitised, and the rest is mixed from its sources to target
weights.  Each stage takes and returns documents; the last adds how often to use each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import decontamination, disclosure, similar_texts, source_mixing, toxicity
from tillcast.llm.tables import read
from tillcast.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and leave out those that score 0.5 or more."""
    model = toxicity.fit_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class that shares 80% of its five-word shingles."""
    return similar_texts.one_per_class(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that give it away."""
    return disclosure.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from all sources by weights 1, 2, 3, at most three copies of each."""
    return source_mixing.take_mix(docs, weights=(1, 2, 3), most_copies=3)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", sanitise_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs, folder = read(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
