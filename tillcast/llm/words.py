"""Hash the words of many texts at once with NumPy, the shared first step of the text operators.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  UTF-8 never uses those bytes inside a
longer character, so whole Arrow text buffers can be handled as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one go; temporary arrays take about 50 times this at most.
PIECE = 1 << 20

#: Bytes between words, and between terms, which consist of letters and digits only.
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
NOT_IN_TERMS = np.zeros(256, bool)
NOT_IN_TERMS[[i for i in range(128) if not chr(i).isalnum()]] = True
_BYTE = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (an invertible finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = PIECE + 1
    while size < n:
        size *= 2
    if size not in _POWERS:
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS.clear()
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def hash_runs(raw: np.ndarray, gap: np.ndarray, first: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of bytes outside ``gap``, and where each begins and ends.

    With ``first``, only so many bytes of each run count.
    """
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(raw) and not gap[0]:
        edge = np.concatenate(([0], edge))
    if len(edge) % 2:
        edge = np.append(edge, len(raw))
    if not len(edge):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    start, end = edge[::2], edge[1::2]
    until = np.minimum(end, start + first) if first else end
    power, inverse = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[: len(raw)], out=total[1:])
    return mix((total[until] - total[start]) * inverse[start] + (until - start).astype(np.uint64)), start, end


def hash_words(texts: pa.Array, between: np.ndarray = BLANKS, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin and end.

    ``between`` marks the bytes that part words; with ``first``, only so many bytes of a word count.

    ``offsets[i]:offsets[i + 1]`` are the words of text ``i``; null and empty texts have none.
    Words never span two texts.
    """
    texts = pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
    n = len(texts)
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = texts.buffers()[2] if n else None
    raw = np.frombuffer(data, np.uint8)[: bounds[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    hashes, counts = [], np.zeros(n, np.int64)
    at = 0
    while at < n:
        # as many whole texts as fit a piece, or one longer text cut at blanks
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE, "right")) - 1)
        if bounds[to] - bounds[at] <= PIECE:
            piece = raw[bounds[at]:bounds[to]]
            inner = (bounds[at:to + 1] - bounds[at])
            spread = np.full(len(piece) + to - at, 32, np.uint8)  # a blank after every text
            spread[np.arange(len(piece)) + np.repeat(np.arange(to - at), np.diff(inner))] = piece
            found, start, _ = hash_runs(spread, between[spread], first)
            counts[at:to] = np.diff(np.searchsorted(start, inner + np.arange(to - at + 1)))
            hashes.append(found)
        else:
            low, high = bounds[at], bounds[to]
            while low < high:
                cut = min(low + PIECE, high)
                while cut < high and not between[raw[cut - 1]]:
                    cut += 1
                found = hash_runs(raw[low:cut], between[raw[low:cut]], first)[0]
                hashes.append(found)
                counts[at] += len(found)
                low = cut
        at = to
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), offsets


def chain(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words; order matters."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n])
    return out


def grams(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs that stay within one text, and the number of the text of each."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    runs = chain(words, size)
    if not len(runs):
        return runs, owner[:0]
    inside = owner[:len(runs)] == owner[size - 1:]
    return runs[inside], owner[:len(runs)][inside]


def text_slices(batch: pa.RecordBatch, column: str, most: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most 4,096 rows whose texts hold about ``most`` bytes, to bound memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        to = max(at + 1, min(at + MOST_TEXTS, int(np.searchsorted(ends, base + most, "right"))))
        yield batch.slice(at, to - at)
        at = to


#: Bits of a shingle's hash that word sets keep; the rest of 64 bits number the texts of a slice.
SET_BITS = 52
#: Most texts in one slice handed to :func:`shingle_sets`.
MOST_TEXTS = 1 << (64 - SET_BITS)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, sorted within each text, with offsets.

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    count = np.diff(offsets)
    runs, owner = grams(words, offsets, size)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.array([chain(words[offsets[i]:offsets[i + 1]], count[i])[0] for i in short], np.uint64)
        runs, owner = np.concatenate([runs, whole]), np.concatenate([owner, short])
    keys = np.sort((owner.astype(np.uint64) << np.uint64(SET_BITS)) | (runs >> np.uint64(64 - SET_BITS)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    sizes = np.bincount((keys >> np.uint64(SET_BITS)).astype(np.int64), minlength=len(count))
    return keys & np.uint64((1 << SET_BITS) - 1), np.concatenate(([0], np.cumsum(sizes)))
