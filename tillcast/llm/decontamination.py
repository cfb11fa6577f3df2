"""Find texts that hold benchmark passages, also with other numbers, names or units.

Terms become templates: numbers, names and units turn into typed placeholders.  Windows of
templates are joined by hash, and windows of mostly numbers by their actual values.  A match counts if its slots agree too: values that are equal
within the benchmark's window are equal in the text's, and different ones differ.  Items too short for a
template are found where they are a whole line or text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as W
from tillcast.llm.tables import frugal, keep, small, without_ids
from tillcast.session import ship_package

#: Terms in a window; a shorter benchmark item of at least SHORTEST terms is one window, and one of fewer must match word for word.
WINDOW, SHORTEST = 10, 6
#: Benchmark windows that every task holds at once; further ones follow in further scans.
MOST_WINDOWS = 2_000_000
#: Words that are units when they follow a number.
UNITS = """percent pct km m cm mm mi mile miles ft foot feet inch inches yard yards kg g mg lb lbs pound pounds ounce ounces
ton tons tonne tonnes l ml litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days
week weeks month months year years usd eur gbp dollar dollars euro euros cent cents degree degrees mph kmh kwh w kw v volt volts
meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms""".split()

_DIGIT, _ENDER = np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58] = True
_ENDER[[ord(c) for c in ".!?:;|\n\r"]] = True
_NUMBER, _NAME, _UNIT, _OPENING = 1, 2, 3, 4
_CUT = "\uf8ff"


def template_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, kind (0 for plain terms), text number and line number of each term of all texts.

    A number starts with a digit.  A name starts with a capital; one that begins a sentence may be
    a name or not, so it has a kind of its own.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    digit = _DIGIT[raw]
    inside = np.zeros(len(raw), bool)  # the point or comma within a number
    inside[1:-1] = digit[:-2] & digit[2:] & ((raw[1:-1] == 46) | (raw[1:-1] == 44))
    values, start, end = W.hash_runs(raw, W.NOT_IN_TERMS[raw] & ~inside)
    owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), start - 1, "right")
    ended = np.concatenate(([0], np.cumsum(_ENDER[raw])))
    opens = ended[start] > ended[np.concatenate(([0], end[:-1]))] if len(start) else np.empty(0, bool)
    one, two = raw[start], raw[np.minimum(start + 1, len(raw) - 1)]
    capital = ((one >= 65) & (one <= 90)) | ((one == 0xC3) & (two >= 0x80) & (two <= 0x9E))
    kinds = np.where(digit[start], _NUMBER, np.where(capital, np.where(opens, _OPENING, _NAME), 0))
    units = W.hash_words(pa.array([" ".join(UNITS)]))[0]
    after_number = np.concatenate(([False], kinds[:-1] == _NUMBER)) if len(kinds) else np.empty(0, bool)
    kinds[after_number & np.isin(kinds, (0, _OPENING)) & np.isin(values, units)] = _UNIT
    return values, kinds, owner, np.cumsum(raw == 10)[start]


def whole_matches(values: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """First term of each group, such as a line, of exactly ``size`` terms."""
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.empty(0, np.int64)
    return first[np.diff(np.append(first, len(group))) == size]


def word_keys(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` terms from each place on, as they are."""
    keys = np.full(len(at), size, np.uint64)
    for i in range(size):
        keys = W.mix(keys + values[at + i])
    return keys


def _readings(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """With names as slots, with names as plain terms, which also matches other capitals, and with all capitals as names."""
    some = np.where(kinds == _OPENING, 0, kinds)
    return some, np.where(some == _NAME, 0, some), np.where(kinds == _OPENING, _NAME, kinds)


def template_windows(values: np.ndarray, kinds: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First term and template hash of each window of ``size`` terms of one text.

    Templates of which less than half is plain would match too much, so such windows are hashed by
    their actual values.  Those with names are left to the reading that has names as plain terms.
    """
    templates = np.where(kinds > 0, W.mix(kinds.astype(np.uint64)), values)
    keys = W.chain(templates, size)
    if not len(keys):
        return np.empty(0, np.int64), keys
    plain = np.concatenate(([0], np.cumsum(kinds == 0)))
    named = np.concatenate(([0], np.cumsum(kinds == _NAME)))
    few = 2 * (plain[size:] - plain[:-size]) < size
    at = np.flatnonzero((owner[:len(keys)] == owner[size - 1:]) & ~(few & (named[size:] > named[:-size])))
    few = at[few[at]]
    actual = np.zeros(len(few), np.uint64)
    for i in range(size):
        actual = W.mix(actual + values[few + i])
    keys[few] = actual
    return at, W.mix(keys[at] + np.uint64(size))


def with_slots(keys: np.ndarray, at: np.ndarray, values: np.ndarray, kinds: np.ndarray, size: int) -> np.ndarray:
    """Combine each window's template hash with which of its slots hold equal values."""
    place = at[:, None] + np.arange(size)
    slot, held = kinds[place] > 0, values[place]
    equal = (held[:, :, None] == held[:, None, :]) & slot[:, :, None] & slot[:, None, :]
    first = np.where(slot, equal.argmax(axis=2) + 1, 0).astype(np.uint64)
    out = keys
    for i in range(size):
        out = W.mix(out + first[:, i])
    return out


def _pieces(part: pa.RecordBatch) -> Iterator[tuple[list[str | None], np.ndarray]]:
    """The slice's texts with their row numbers; a very long text comes in overlapping pieces."""
    texts = part.column("text").to_pylist()
    if len(texts) > 1 or len(texts[0] or "") <= 4 * W.PIECE:
        yield texts, np.arange(len(texts))
        return
    text, at = texts[0], 0
    while at < len(text):
        cut = text.find(" ", at + W.PIECE)
        cut = cut if cut >= 0 else len(text)
        # a term that no item has marks the cut, so that it is no end of a line
        yield [(_CUT + " ") * (at > 0) + text[at:cut] + (" " + _CUT) * (cut < len(text))], np.zeros(1, int)
        back = cut
        for _ in range(2 * WINDOW):
            back = max(at, text.rfind(" ", at, back))
        at = back if at < back and cut < len(text) else cut


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", most_windows: int = MOST_WINDOWS) -> DataFrame:
    """Per row of ``docs``: its id, ``contaminated``, ``items`` (benchmark ids found, sorted) and ``windows`` matched.

    Null and empty texts hold nothing; benchmark items under six terms count only where they are a
    whole line or text; all items with a window that is found are named.  Rows that repeat
    an id share what is found in any of them, and rows without an id are never matched.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def index(batches):
        for batch in batches:
            for part in W.text_slices(batch, "text", W.PIECE):
                items = part.column("id").to_numpy(zero_copy_only=False)
                for texts, rows in _pieces(part):
                    values, kinds, owner, _ = template_terms(texts)
                    count = np.bincount(owner, minlength=len(texts))
                    for size in range(1, SHORTEST):
                        at = whole_matches(values, owner, size)
                        keys = pa.array(word_keys(values, at, size).view(np.int64))
                        yield pa.RecordBatch.from_arrays([pa.array(items[rows[owner[at]]], pa.int64()), pa.array(np.full(len(at), size), pa.int32()), keys, keys],
                                                         names=["item", "size", "template", "exact"])
                    for size in range(SHORTEST, WINDOW + 1):
                        whole = count[owner] == size if size < WINDOW else count[owner] >= size
                        v, o = values[whole], owner[whole]
                        for k in _readings(kinds[whole]):
                            at, keys = template_windows(v, k, o, size)
                            yield pa.RecordBatch.from_arrays([
                                pa.array(items[rows[o[at]]], pa.int64()), pa.array(np.full(len(at), size), pa.int32()),
                                pa.array(keys.view(np.int64)), pa.array(with_slots(keys, at, v, k, size).view(np.int64))],
                                names=["item", "size", "template", "exact"])

    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    held = keep(items.mapInArrow(index, "item long, size int, template long, exact long").distinct())
    windows = keep(held.select("exact", "template", "size").distinct())
    scans = max(1, -(-windows.count() // most_windows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for scan in range(scans):  # each scan's windows are bounded, so they may be sent to every task
        own = windows.where(F.pmod("exact", F.lit(scans)) == scan).toArrow()
        more = _match(texts, {c: own.column(c).to_numpy() for c in own.column_names})
        found = more if found is None else found.union(more)
    found = keep(found.where("id IS NOT NULL"))
    named = found.join(small(held.select("exact", "item").distinct()), "exact").select("id", "item", F.lit(0).alias("windows"))
    found = keep(named.union(found.select("id", F.lit(None).cast("long"), "windows")).groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"), F.sum("windows").alias("windows")))
    return (texts.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.col("items").isNotNull().alias("contaminated"),
                    F.coalesce("items", F.array().cast("array<long>")).alias("items"), F.coalesce("windows", F.lit(0)).alias("windows")))


def _match(texts: DataFrame, index: dict[str, np.ndarray]) -> DataFrame:
    """The windows of ``index`` that each text holds, by their hash ``exact``, and at how many places."""
    order = np.argsort(index["exact"].view(np.uint64))
    exact = index["exact"].view(np.uint64)[order]
    sizes = {int(s): np.unique(index["template"][index["size"] == s].view(np.uint64)) for s in np.unique(index["size"])}
    shared = texts.sparkSession.sparkContext.broadcast((exact, sizes))

    def match(batches):
        exact, sizes = shared.value
        maybe = {}
        for size, known in sizes.items():
            maybe[size] = np.zeros(1 << 22, bool)
            maybe[size][(known >> np.uint64(42)).astype(np.int64)] = True
        for batch in batches:
            for part in W.text_slices(batch, "text", W.PIECE):
                for pieces, rows in _pieces(part):
                    values, kinds, owner, line = template_terms(pieces)
                    hits = []
                    for size, known in sizes.items():
                        if size < SHORTEST:
                            at = np.union1d(whole_matches(values, line, size), whole_matches(values, owner, size))
                            keys = word_keys(values, at, size)
                            at, keys = at[same := np.isin(keys, known)], keys[same]
                            hits.append(np.stack([rows[owner[at]], at, np.searchsorted(exact, keys)], axis=1))
                            continue
                        for read in _readings(kinds):
                            at, keys = template_windows(values, read, owner, size)
                            near = maybe[size][(keys >> np.uint64(42)).astype(np.int64)]
                            near[near] = np.isin(keys[near], known)
                            at, keys = at[near], keys[near]
                            full = with_slots(keys, at, values, read, size)
                            place = np.minimum(np.searchsorted(exact, full), len(exact) - 1)
                            same = exact[place] == full
                            hits.append(np.stack([rows[owner[at[same]]], at[same], place[same]], axis=1))
                    if hits and len(hits := np.concatenate(hits)):
                        hits = np.unique(hits, axis=0)
                        new = np.concatenate(([True], (hits[1:, :2] != hits[:-1, :2]).any(axis=1)))  # each place counts once
                        hits, back = np.unique(hits[:, ::2], axis=0, return_inverse=True)
                        many = np.bincount(back.ravel(), new, len(hits)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(hits[:, 0])), pa.array(exact[hits[:, 1]].view(np.int64)), pa.array(many)],
                                                         names=["id", "exact", "windows"])

    return texts.mapInArrow(frugal(match), f"id {texts.schema['id'].dataType.simpleString()}, exact long, windows long")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``."""
    return without_ids(docs, find_leaks(docs, benchmark, id_col, text_col).where("contaminated").select(id_col), id_col)
