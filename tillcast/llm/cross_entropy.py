"""Score texts by how much better a target language model predicts them than a background one.

Both models are word bigram models over one vocabulary, the words that the corpus repeats, and
fall back on single words.  The score is the mean difference of their losses per word: the
lower, the closer a text is to the target.  Slices of texts ask for the counts they need, first
of their words, then of their bigrams.  Each question goes to the bucket of its hash, where the
whole corpus is counted, so no machine ever holds the vocabulary.  An answer tells what the other
slices hold, which is nothing for most bigrams and so takes little room.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as W
from tillcast.llm.tables import keep, partitions, small
from tillcast.session import ship_package

#: A word of the vocabulary occurs at least this often; all others count as one word.
LEAST_COUNT = 3
#: Words of evidence that the single-word model counts for in the bigram model.
BACKOFF = 20.0

#: Bytes of text in a slice.  Larger ones ask fewer questions and take more memory.
SLICE = 16 << 20

#: Stand for the hashes of all other words and of the start of a text.
_OTHER, _START = 1, 2
_HEADER = pa.struct([(c, pa.binary()) for c in ("ids", "null", "n", "target", "order", "words", "counts", "totals")])
_HEADER_SQL = f"struct<{', '.join(f'`{f.name}`: binary' for f in _HEADER)}>"


def score_texts(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_words`` and ``score``, the target loss less the background loss per word.

    ``target_ids`` has one column with the ids of the target texts; the background is all texts.  A
    text's own words and bigrams don't count as evidence for it.  Texts without words, nulls included, score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = small(keep(target_ids.toDF("_target").where("_target IS NOT NULL").distinct()))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(wanted, texts.id == wanted["_target"], "left").select("id", "text", F.col("_target").isNotNull().alias("target"))
    buckets = 2 * partitions(spark)

    def ask_words(batches):
        number = 0
        for batch in batches:
            for part in W.text_slices(batch, "text", SLICE):
                block = (TaskContext.get().partitionId() << 32) + number
                number += 1
                hashes, offsets = W.hash_words(part.column("text"))
                n, target = np.diff(offsets), part.column("target").to_numpy(zero_copy_only=False).astype(bool)
                words, order = np.unique(hashes, return_inverse=True)
                header = {"ids": part.column("id").fill_null(0).to_numpy().tobytes(), "null": np.asarray(part.column("id").is_null()).tobytes(),
                          "n": n.tobytes(), "target": target.tobytes(), "order": _pack(order)}
                texts = np.array([part.num_rows, target.sum()], np.int64).tobytes()
                yield from _questions(block, words, order, np.repeat(target, n), header, buckets, texts).to_batches()

    def ask_bigrams(table):
        head, counts, words = _answers(table)
        order = _unpack(head["order"])[0]
        target = np.repeat(np.frombuffer(head["target"], bool), np.frombuffer(head["n"], np.int64))
        counts += _count(order, target, len(words))
        totals = np.stack([np.frombuffer(t, np.int64) for t in table.column("totals").to_pylist()])
        known = counts[0] >= LEAST_COUNT
        common = np.flatnonzero(known)[np.argsort(-np.bincount(order, minlength=len(words))[known], kind="stable")]
        number = np.full(len(words), len(common))
        number[common] = np.arange(len(common))  # small numbers for frequent words take little room
        head |= {"words": _pack(words[common]), "counts": _pack(counts[:, common]), "order": _pack(number[order]),
                 "totals": np.append(totals[:, :5].sum(axis=0), totals[0, 5:]).tobytes()}
        keys, place = np.unique(_bigrams(head)[2], return_inverse=True)
        return _questions(table.column("block")[0].as_py(), keys, place, target, head, buckets)

    def score(table):
        head, seen, _ = _answers(table)
        counts, n = _unpack(head["counts"], 2), np.frombuffer(head["n"], np.int64)
        totals = np.frombuffer(head["totals"], np.int64)
        words, other, vocabulary, texts = totals[:2], totals[2:4], totals[4], totals[5:]
        before, word, bigrams = _bigrams(head)
        keys, place = np.unique(bigrams, return_inverse=True)
        owner, size = np.repeat(np.arange(len(n)), n), counts.shape[1] + 2
        member = np.frombuffer(head["target"], bool)[owner]
        seen += _count(place, member, len(keys))
        own_pair = _repeats(owner * np.int64(len(keys)) + place)
        own_word = _repeats(owner * np.int64(size) + word)
        follows = before < size - 1  # the word before is the previous one, unless the text starts here
        own_before = np.where(follows, np.roll(own_word, 1), 1)
        losses = []
        for i, mine in enumerate((np.ones(len(owner), np.int64), member.astype(np.int64))):
            known = np.append(counts[i], [other[i], texts[i]])
            single = (known[word] - mine * own_word + 1) / (words[i] - mine * n[owner] + vocabulary + 2)
            pair = seen[i][place] - mine * own_pair
            losses.append(-np.log((pair + BACKOFF * single) / (np.maximum(known[before] - mine * own_before, pair) + BACKOFF)))
        total = np.bincount(owner, losses[1] - losses[0], len(n))
        return pa.table({"id": pa.array(np.frombuffer(head["ids"], np.int64), mask=np.frombuffer(head["null"], bool)),
                         "n_words": pa.array(n), "score": pa.array(total / np.maximum(n, 1))})

    questions = f"bucket int, block long, keys binary, counts binary, totals binary, header {_HEADER_SQL}"
    return (texts.mapInArrow(ask_words, questions).groupBy("bucket").applyInArrow(_add_up, questions)
            .groupBy("block").applyInArrow(ask_bigrams, questions).groupBy("bucket").applyInArrow(lambda table: _without_keys(_add_up(table)), questions)
            .groupBy("block").applyInArrow(score, "id long, n_words long, score double").withColumnRenamed("id", id_col))


def _count(place: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` keys occurs in a slice, in all texts and in target texts."""
    return np.stack([np.bincount(place, minlength=size), np.bincount(place[target], minlength=size)])


def _repeats(codes: np.ndarray) -> np.ndarray:
    """For each code, how often it occurs."""
    _, place, times = np.unique(codes, return_inverse=True, return_counts=True)
    return times[place]


def _questions(block: int, keys: np.ndarray, place: np.ndarray, target: np.ndarray, header: dict[str, bytes], buckets: int,
               texts: bytes | None = None) -> pa.Table:
    """A row per bucket with the slice's own counts of the bucket's keys; one row also carries the header.

    ``keys`` are sorted hashes and buckets are ranges of them, so answers in the order of buckets fit the keys.
    With ``texts``, the slice's numbers of texts and target texts, every bucket is asked for its totals too.
    """
    counts = _count(place, target, len(keys))
    cut = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))
    short = (keys >> np.uint64(16)).astype(np.int64)  # 48 bits, sent as gaps
    rows = [k for k in range(buckets) if texts or cut[k + 1] > cut[k] or k == block % buckets]
    return pa.table([pa.array(rows, pa.int32()), pa.array([block] * len(rows), pa.int64()),
                     pa.array([_pack(np.diff(short[cut[k]:cut[k + 1]], prepend=0)) for k in rows], pa.binary()),
                     pa.array([_pack(counts[:, cut[k]:cut[k + 1]]) for k in rows], pa.binary()), pa.array([texts] * len(rows), pa.binary()),
                     pa.array([header if k == block % buckets else None for k in rows], _HEADER)],
                    names=["bucket", "block", "keys", "counts", "totals", "header"])


def _add_up(table: pa.Table) -> pa.Table:
    """Add up a bucket's counts over all slices, and answer each slice with what the others hold of its keys.

    Where slices sent their numbers of texts, the answers hold totals, each for all texts and target
    texts: the bucket's words, those outside the vocabulary, the vocabulary's size, and all texts.
    """
    keys = [np.cumsum(_unpack(k)[0]) for k in table.column("keys").to_pylist()]
    ends = np.cumsum([0, *map(len, keys)])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack(c, 2) for c in table.column("counts").to_pylist()], axis=1)
    sums = np.stack([np.bincount(place, c, len(known)).astype(np.int64) for c in counts])
    texts, totals = table.column("totals"), None
    if not texts.null_count:
        rare = sums[0] < LEAST_COUNT
        totals = np.concatenate([sums.sum(axis=1), sums[:, rare].sum(axis=1), [(~rare).sum()],
                                 np.sum([np.frombuffer(t, np.int64) for t in texts.to_pylist()], axis=0)]).astype(np.int64).tobytes()
    others = sums[:, place] - counts
    return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "keys": table.column("keys"),
                     "counts": pa.array([_pack(others[:, a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
                     "totals": pa.array([totals] * len(table), pa.binary()), "header": table.column("header")})


def _without_keys(table: pa.Table) -> pa.Table:
    """Answers for slices that don't need their keys again."""
    return table.set_column(2, "keys", pa.nulls(len(table), pa.binary()))


def _answers(table: pa.Table) -> tuple[dict[str, bytes], np.ndarray, np.ndarray]:
    """A slice's header, the other slices' counts of its keys in all texts and in target texts, and the keys if they came back."""
    table = table.sort_by("bucket")
    counts = np.concatenate([_unpack(c, 2) for c in table.column("counts").to_pylist()], axis=1)
    keys = [np.cumsum(_unpack(k)[0]) for k in table.column("keys").to_pylist() if k]
    return next(h for h in table.column("header").to_pylist() if h), counts, np.concatenate(keys) if keys else np.empty(0, np.int64)


def _bigrams(head: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a slice the number of the word before, its own number, and the hash of both.

    Two numbers follow those of the slice's words: for other words, and for the start of a text.
    """
    words, n = _unpack(head["words"])[0].view(np.uint64), np.frombuffer(head["n"], np.int64)
    word = _unpack(head["order"])[0]
    before = np.concatenate(([0], word[:-1])) if len(word) else word.copy()
    before[(np.cumsum(n) - n)[n > 0]] = len(words) + 1
    hashes = np.append(words, np.array([_OTHER, _START], np.uint64))
    return before, word, W.mix(W.mix(hashes[before]) + hashes[word])


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, lowest bytes first, without the bytes that are zero in all, compressed."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8) if numbers.min(initial=0) >= 0 else 8
    return width.to_bytes(1) + numbers.size.to_bytes(8) + pa.compress(planes[:width].tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, rows: int = 1) -> np.ndarray:
    width, size = data[0], int.from_bytes(data[1:9])
    planes = np.frombuffer(pa.decompress(data[9:], width * size, "zstd", asbytes=True), np.uint8)
    out = np.zeros((size, 8), np.uint8)
    out[:, :width] = planes.reshape(width, size).T
    return out.view("<i8").reshape(rows, -1)
