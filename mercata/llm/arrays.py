"""Whole-array text helpers for Arrow batches: words, rolling hashes and window anchors.

Every function works on the UTF-8 bytes of one text as a numpy array, so a
text costs a few vector operations instead of a Python step per word. Hashes
are polynomials modulo 2**64: with prefix sums, the hash of any slice costs one
subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Base of the polynomial hash (odd, so that it has an inverse modulo 2**64), and odd mixing factors.
BASE = 0x9E3779B97F4A7C15
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

#: Starts handled at once in a long text; positions inside a block fit ``POSITION`` bits.
BLOCK = 1 << 18
POSITION = np.uint64((1 << 20) - 1)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Upper to lower case for A to Z, and the bytes that end a plain word: ASCII characters other than letters and digits.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

#: Blocks of scripts that write no spaces, as ranges of the first two bytes of UTF-8.
UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3))

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        inverse = pow(BASE, -1, 1 << 64)
        made = []
        for base in (BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``slice_hash`` reads the hash of any slice of ``values``."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], dtype=np.uint64, out=sums[1:])
    return sums


def slice_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:stop]``: equal slices have equal hashes wherever they stand."""
    return mix((sums[stop] - sums[start]) * powers(len(sums))[1][start])


def word_spans(data: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are no separators (by default ASCII white space)."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word."""
    out = np.empty(len(starts), dtype=np.uint64)
    step = 1 << 16
    for i in range(0, len(starts), step):
        a, b = starts[i : i + step], ends[i : i + step]
        sums = prefix_sums(data[a[0] : b[-1]].astype(np.uint64) + np.uint64(1))
        out[i : i + step] = slice_hash(sums, a - a[0], b - a[0])
    return out


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where the characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese begin, by the first two bytes of UTF-8."""
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    code = data[lead].astype(np.int64) << 8 | data[lead + 1]
    return lead[np.any([(code >= a) & (code <= b) for a, b in UNSPACED], axis=0)]


def plain_words(data: np.ndarray) -> np.ndarray:
    """Hashes of a text's words without regard to letter case (A to Z) and ASCII punctuation.

    Characters of scripts that write no spaces are words of their own.
    """
    starts, ends = word_spans(data, _BREAK)
    single = _unspaced(data)
    if len(single):
        after = single + np.where(data[single] >= 0xF0, 4, 3)
        edges = np.unique(np.concatenate([starts, ends, single, after]))
        inside = np.searchsorted(starts, edges[:-1], "right") > np.searchsorted(ends, edges[:-1], "right")
        starts, ends = edges[:-1][inside], edges[1:][inside]
    return word_hashes(_LOWER[data], starts, ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def stretches(values: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Split the windows of a text by their anchor; yields (anchor, digest, first, last) arrays.

    The anchor of a window is its gram with the smallest hash, the leftmost of
    equals, so equal windows have equal anchors at the same place inside. Each
    stretch is a run of window starts ``first`` to ``last`` with one anchor;
    ``digest`` identifies everything that its windows cover. Equal windows
    therefore always meet under their anchor, whatever surrounds them.
    """
    for at in range(0, len(values) - window + 1, BLOCK):
        part = values[at : at + BLOCK + window - 1]
        sums = prefix_sums(part)
        starts = np.arange(len(part) - gram + 1)
        grams = slice_hash(sums, starts, starts + gram)
        lowest = sliding_min((grams & ~POSITION) | starts.astype(np.uint64), window - gram + 1) & POSITION
        cuts = np.flatnonzero(np.diff(lowest)) + 1
        first = np.concatenate([[0], cuts])
        last = np.concatenate([cuts, [len(lowest)]]) - 1
        anchor_at = lowest[first].astype(np.int64)
        place = ((anchor_at - first) << 20 | (last - first)).astype(np.uint64)
        digest = mix(slice_hash(sums, first, last + window) + place * MIX_A)
        yield grams[anchor_at], digest, first + at, last + at


def window_hashes(values: np.ndarray, first: int, last: int, window: int) -> np.ndarray:
    """Hashes of the windows that start at ``first`` to ``last``."""
    sums = prefix_sums(values[first : last + window])
    starts = np.arange(last - first + 1)
    return slice_hash(sums, starts, starts + window)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task makes of them at a time."""
    for batch in batches:
        for at in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(at, rows)


def utf8_rows(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow column, without copying; null counts as empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        wide = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        _, ends, data = chunk.buffers()
        ends = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
        missing = chunk.is_null().to_numpy(zero_copy_only=False)
        for i in range(len(chunk)):
            yield data[:0] if missing[i] else data[ends[i] : ends[i + 1]]


def flat(parts: list[np.ndarray], dtype: type) -> np.ndarray:
    """The parts one after another; hashes are reinterpreted as signed for Spark's ``bigint``."""
    whole = np.concatenate(parts) if parts else np.empty(0, dtype=dtype)
    return whole.view(np.int64) if whole.dtype == np.uint64 else whole.astype(dtype, copy=False)
