"""Find periodic runs of words, such as a phrase said over and over, by dyadic square catching.

Words are numbered and appended text by text.  For every power of two, each completed block of so
many words becomes a catcher: it compares itself with the latest words, as many as it has, from one
to two block lengths after its start.  Two neighbouring blocks that recur at the same distance are a
new square, a sequence said twice in a row.  Squares of one distance that touch merge into a run,
which then grows word by word to its full length.  Each size of block costs one pass over the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as W
from tillcast.session import ship_package


def _stretch(numbers: np.ndarray, low: int, high: int, period: int) -> tuple[int, int]:
    """Widen ``low:high`` while each word equals the one ``period`` words later."""
    step = 64
    while True:
        to = min(high + step, len(numbers) - period)
        differ = numbers[high:to] != numbers[high + period:to + period]
        if differ.any() or to == high:
            high += int(differ.argmax()) if len(differ) else 0
            break
        high, step = to, 2 * step
    step = 64
    while low:
        at = max(0, low - step)
        differ = (numbers[at:low] != numbers[at + period:low + period])[::-1]
        if differ.any():
            low -= int(differ.argmax())
            break
        low, step = at, 2 * step
    return low, high


def catch_runs(numbers: np.ndarray, lengths: np.ndarray, repeats: int = 4, shortest: int = 6) -> Iterator[tuple[int, int, int]]:
    """Start, length and smallest period of each run of at least ``repeats`` periods and ``shortest`` words.

    ``numbers`` holds the words of texts from the longest to the shortest, each text followed by a
    number found nowhere else, and ``lengths`` the texts' numbers of words.  ``repeats`` is 4 or more,
    so that every run holds two whole neighbouring blocks that recur.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods may hold no two whole blocks")
    ends = np.cumsum(lengths + 1)
    suffixes = numbers.astype(np.uint64)  # a hash of the next ``size`` words from each word on
    covered = np.zeros(len(numbers), np.int64)  # where the longest known run over each word ends
    size = 1
    while texts := int(np.searchsorted(-lengths, -repeats * size, "right")):
        n = int(ends[texts - 1])
        suffixes = np.concatenate([suffixes[:n], np.zeros(-n % size, np.uint64)])
        recurs = suffixes[size:].reshape(-1, size) == suffixes[:-size:size, None]
        block, more = np.nonzero(recurs[:-1] & recurs[1:])
        start, period = block * size, size + more
        new = covered[start] < start + 2 * size + period  # squares within a run of a shorter period are part of it
        start, period = start[new], period[new]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        merged = np.zeros(len(start), bool)
        merged[1:] = (period[1:] == period[:-1]) & (start[1:] == start[:-1] + size)
        for at, q in zip(start[~merged].tolist(), period[~merged].tolist(), strict=True):
            low, high = _stretch(numbers, at, at + 2 * size, q)
            length = high - low + q
            if length >= max(shortest, repeats * q):
                covered[low:low + length] = np.maximum(covered[low:low + length], low + length)
                yield low, length, q
        following = np.zeros(n, np.uint64)
        following[:n - size] = suffixes[size:n]
        suffixes = W.mix(suffixes[:n] * np.uint64(0x9E3779B97F4A7C15) + following)
        size *= 2


def text_runs(texts: list[list[bytes]], repeats: int = 4, shortest: int = 6) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start and then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    if not lengths.sum():
        return [[] for _ in texts]
    words = pa.array(chain.from_iterable(texts[i] for i in order), pa.large_binary()).dictionary_encode()
    numbers = np.insert(words.indices.to_numpy().astype(np.int64), np.cumsum(lengths), len(words.dictionary) + np.arange(len(texts)))
    first = np.concatenate(([0], np.cumsum(lengths + 1)))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in catch_runs(numbers, lengths, repeats, shortest):
        place = int(np.searchsorted(first, start, "right")) - 1
        runs[order[place]].append((start - int(first[place]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, each run cut to its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = list(compress(words, keep))
    return b" ".join(words)


def find_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``runs`` and ``collapsed``.

    Words are parted by blanks, tabs and line breaks, and compared as written.  ``runs`` lists, by
    start and period, each stretch of words (start counts from 0) that repeats its first ``period``
    words at least ``repeats`` times, has at least ``shortest`` words and can't be made longer.
    ``collapsed`` is the text with single blanks and each run cut to its first period.  Null and
    empty texts have no words, no runs and an empty ``collapsed``; rows with equal ids stay apart.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches):
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                split = [text.split() if text else [] for text in part.column("text").cast(pa.large_binary()).to_pylist()]
                found = text_runs(split, repeats, shortest)
                rows = [[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs in found]
                collapsed = pa.array([collapse(w, r) for w, r in zip(split, found, strict=True)], pa.large_binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(w) for w in split], pa.int64()), pa.array(rows, run),
                                                  collapsed.cast(pa.large_string()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string") \
        .withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, the longest one (of equals the first, then the shortest period), and
    digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    return find_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                                  F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
