"""Choose texts that resemble a target by importance resampling.

Two generative models over hashed word n-grams, one of the target texts and one of all raw
texts, give each text a weight: how much likelier the target model makes it.  Adding Gumbel
noise to the logarithm of the weights and taking the highest sums draws a sample without
replacement in proportion to the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as W
from tillcast.llm.tables import keep, small
from tillcast.session import ship_package

#: One- and two-word grams are hashed to 2**SLOT_BITS numbers, so both models have a fixed size.
SLOT_BITS, GRAMS = 16, (1, 2)


def text_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text number of every n-gram of every text."""
    hashes, offsets = W.hash_words(texts)
    found = [W.grams(hashes, offsets, size) for size in GRAMS]
    slots = np.concatenate([W.mix(runs + np.uint64(size)) for (runs, _), size in zip(found, GRAMS, strict=True)])
    return (slots >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.concatenate([owner for _, owner in found])


def log_ratios(texts: DataFrame) -> np.ndarray:
    """Per slot, the logarithm of its probability in target texts over that in all texts.

    ``texts`` has the columns text and target (boolean).  Each task adds up its own counts first.
    """
    def count(batches):
        totals = np.zeros((2, 1 << SLOT_BITS), np.int64)
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                slots, owner = text_slots(part.column("text"))
                wanted = part.column("target").to_numpy(zero_copy_only=False).astype(bool)[owner]
                totals += np.stack([np.bincount(slots, minlength=1 << SLOT_BITS), np.bincount(slots[wanted], minlength=1 << SLOT_BITS)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << SLOT_BITS)), pa.array(totals[0]), pa.array(totals[1])], names=["slot", "raw", "target"])

    sums = (texts.mapInArrow(count, "slot long, raw long, target long").groupBy("slot")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    counts = np.ones((2, 1 << SLOT_BITS))
    for i, name in enumerate(("raw", "target")):
        counts[i, sums.column("slot").to_numpy()] += sums.column(name).to_numpy()
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def importance_sample(docs: DataFrame, target_ids: DataFrame, share: float = 0.8, seed: int = 11,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``log_weight`` and whether it was ``sampled``.

    ``target_ids`` has one column with the ids of the target texts.  The sample has ``share`` of all
    rows; equal rows are drawn together.  Null and empty texts have log weight 0.  Without any
    target text all weights are nearly alike and the draw is nearly uniform.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = small(keep(target_ids.toDF("_target").where("_target IS NOT NULL").distinct()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(wanted, texts.id == wanted["_target"], "left").select("text", F.col("_target").isNotNull().alias("target"))
    ratios = spark.sparkContext.broadcast(log_ratios(marked))

    def weigh(batches):
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                slots, owner = text_slots(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.bincount(owner, ratios.value[slots], part.num_rows))], names=["id", "log_weight"])

    chance = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = keep(texts.mapInArrow(weigh, f"id {texts.schema['id'].dataType.simpleString()}, log_weight double")
                   .withColumn("rank", F.col("log_weight") - F.log(-F.log(chance))))
    least = kth_highest(weighed, F.col("rank"), round(share * weighed.count()))
    return weighed.select(F.col("id").alias(id_col), "log_weight", (F.col("rank") >= least).alias("sampled"))


def kth_highest(rows: DataFrame, value: Column, k: int, steps: int = 4096) -> float:
    """The ``k``-th highest value, found by counting in ever finer steps; no row leaves its task."""
    if k <= 0:
        return float("inf")
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low is not None and low < high and low + (high - low) / steps > low:
        width = (high - low) / steps
        counts = dict(rows.where(value.between(low, high)).groupBy(F.least(F.floor((value - low) / width), F.lit(steps - 1)).alias("step")).count().collect())
        for step in sorted(counts, reverse=True):
            if above + counts[step] >= k:
                break
            above += counts[step]
        inside = rows.where(value.between(low, high) & (F.least(F.floor((value - low) / width), F.lit(steps - 1)) == step))
        low, high = inside.agg(F.min(value), F.max(value)).first()
    return float("inf") if low is None else low
