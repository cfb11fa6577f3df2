"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for it, and the product of two
terms' vectors is the weight of meeting both in one text.  So an insult next to a mention of a
group can weigh more than the two apart.  Terms are words and their first letters, which also
catch unseen endings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as W
from tillcast.llm.tables import frugal
from tillcast.session import ship_package

#: Labelled texts to learn from; more are left out in the order of a hash of their ids.
MOST_EXAMPLES = 20_000
#: Terms are hashed to 2**TERM_BITS numbers, and the model keeps the KEPT most telling ones.
TERM_BITS, KEPT, FACTORS = 20, 4096, 4
#: Leading bytes of a word that count as terms of their own, besides the whole word.
STEMS = (5, 7)


@dataclass
class FactorizationMachine:
    """``terms`` (sorted), their weights and vectors, and the score of a text without any of them."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    base: float

    def scores(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of ``n`` texts; text ``rows[i]`` holds term number ``columns[i]``, each once."""
        return 1 / (1 + np.exp(-np.clip(self._sums(rows, columns, n)[0], -30, 30)))

    def _sums(self, rows: np.ndarray, columns: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        held = self.vectors[columns]
        total = np.stack([np.bincount(rows, held[:, f], n) for f in range(held.shape[1])], axis=1)
        pairs = (total ** 2).sum(axis=1) - np.bincount(rows, (held ** 2).sum(axis=1), n)
        return self.base + np.bincount(rows, self.weights[columns], n) + pairs / 2, total


def held_out(id_column: Column) -> Column:
    """A fifth of all ids, never learnt from."""
    return F.pmod(F.crc32(id_column.cast("string")), F.lit(5)) == 0


def text_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, of ``known`` ones only if given, as pairs (text, term)."""
    pairs = []
    for first in (None, *STEMS):
        hashes, offsets = W.hash_words(texts, W.NOT_IN_TERMS, first)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        terms = W.mix(hashes + np.uint64(first or 0)) >> np.uint64(64 - TERM_BITS)
        if known is not None:
            hit = known[terms.astype(np.int64)]
            terms, owner = terms[hit], owner[hit]
        pairs.append((owner.astype(np.uint64) << np.uint64(TERM_BITS)) | terms)
    pairs = np.unique(np.concatenate(pairs))
    return (pairs >> np.uint64(TERM_BITS)).astype(np.int64), (pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most: int = MOST_EXAMPLES) -> FactorizationMachine:
    """Learn from at most ``most`` labelled texts outside the held-out fifth.

    Rows with a null id or label teach nothing.  Without examples of both kinds, every text gets
    the share of toxic labels as its score, or 0 without any labels.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id")))
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most))

    def count(batches):
        texts = np.zeros((2, 1 << TERM_BITS), np.int64)
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                rows, found = text_terms(part.column("text"))
                toxic = part.column("label").to_numpy()[rows] == 1
                texts += np.stack([np.bincount(found, minlength=texts.shape[1]), np.bincount(found[toxic], minlength=texts.shape[1])])
        some = np.flatnonzero(texts[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(texts[0, some]), pa.array(texts[1, some])], names=["term", "texts", "toxic"])

    # the sample has at most `most` rows, so it may be sent to every task
    examples = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("label", "text"))
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, n):
        odds = np.clip(toxic / n if n else 0, 1e-9, 1 - 1e-9)
        return FactorizationMachine(np.empty(0, np.int64), np.empty(0), np.empty((0, FACTORS)), float(np.log(odds / (1 - odds))))
    # keep the terms whose share of texts differs most between the labels, in standard errors
    expected = F.col("texts") * (toxic / n)
    telling = (examples.mapInArrow(count, "term long, texts long, toxic long").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
               .withColumn("strength", F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)).where("texts >= 3 AND strength > 2")
               .orderBy(F.desc("strength"), "term").limit(KEPT))
    terms = np.sort(np.array([r.term for r in telling.collect()], np.int64))

    def hold(batches):
        known = np.zeros(1 << TERM_BITS, bool)
        known[terms] = True
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                rows, found = text_terms(part.column("text"), known)
                cut = np.searchsorted(rows, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(np.searchsorted(terms, found), pa.int32()))],
                    names=["label", "terms"])

    held = examples.mapInArrow(hold, "label int, terms array<int>").toArrow()
    lists = held.column("terms").combine_chunks()
    rows = np.repeat(np.arange(n, dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    return fit(rows, lists.flatten().to_numpy(), held.column("label").to_numpy().astype(float), terms)


def fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, terms: np.ndarray, passes: int = 100, batch: int = 2000) -> FactorizationMachine:
    """Fit by gradient steps of adaptive size, from pairs of text and place in ``terms``.

    Each step takes ``batch`` texts in a fixed random order, which bounds its memory.  The same
    examples always give the same model.
    """
    n, toxic, random = len(labels), labels.sum(), np.random.default_rng(1)
    place = random.permutation(n)
    order = np.argsort(place[rows], kind="stable")
    rows, columns, labels = place[rows][order], columns[order], labels[np.argsort(place)]
    edges = np.append(np.arange(0, n, batch), n)
    cuts = np.searchsorted(rows, edges)
    model = FactorizationMachine(terms, np.zeros(len(terms)), random.normal(0, 0.05, (len(terms), FACTORS)), float(np.log(toxic / (n - toxic))))
    seen = [1e-8, np.full(len(terms), 1e-8), np.full((len(terms), FACTORS), 1e-8)]
    for _ in range(passes):
        for low, high, start, end in zip(edges, edges[1:], cuts, cuts[1:], strict=False):
            own, held, size = rows[start:end] - low, columns[start:end], high - low
            sums, total = model._sums(own, held, size)
            error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels[low:high]) / size
            pull = error[own][:, None] * (total[own] - model.vectors[held])
            gradients = [error.sum(), np.bincount(held, error[own], len(terms)) + 1e-5 * model.weights,
                         np.stack([np.bincount(held, pull[:, f], len(terms)) for f in range(FACTORS)], axis=1) + 1e-4 * model.vectors]
            for i, gradient in enumerate(gradients):
                seen[i] = seen[i] + gradient ** 2
            model.base -= 0.3 * gradients[0] / np.sqrt(seen[0])
            model.weights -= 0.3 * gradients[1] / np.sqrt(seen[1])
            model.vectors -= 0.05 * gradients[2] / np.sqrt(seen[2])
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.

    Null and empty texts get the score of a text without telling terms.  Each row is scored by
    its text alone, so repeated rows agree.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        known, place = np.zeros(1 << TERM_BITS, bool), np.zeros(1 << TERM_BITS, np.int64)
        known[model.terms], place[model.terms] = True, np.arange(len(model.terms))
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                rows, terms = text_terms(part.column("text"), known)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.scores(rows, place[terms], part.num_rows))], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
            .select(F.col("id").alias(id_col), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", at_least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``at_least`` so much; rows pass once, without a join."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches):
        model = shared.value
        known, place = np.zeros(1 << TERM_BITS, bool), np.zeros(1 << TERM_BITS, np.int64)
        known[model.terms], place[model.terms] = True, np.arange(len(model.terms))
        for batch in batches:
            for part in W.text_slices(batch, text_col):
                rows, terms = text_terms(part.column(text_col), known)
                yield part.filter(pa.array(model.scores(rows, place[terms], part.num_rows) < at_least))

    return docs.mapInArrow(frugal(clean), docs.schema)
