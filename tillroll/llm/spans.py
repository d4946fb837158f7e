"""Vectorised work on the UTF-8 bytes of a column of texts.

Every function works on a slice of an Arrow column as one byte array, so the
cost per document is a handful of NumPy calls over the whole slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

# Words are runs of anything but a blank or the controls from tab to carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True


def separators_but(ascii_word_characters: str) -> np.ndarray:
    """Separators for words of the given ASCII characters and all others outside ASCII."""
    table = np.arange(256) < 128
    table[list(ascii_word_characters.encode())] = False
    return table


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, offsets)`` of consecutive rows with about ``limit`` bytes.

    A single longer text forms a slice of its own.  Missing texts are empty.
    """
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    yield from _cut(data, offsets, limit)


def _cut(data: np.ndarray, offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse = np.full(n, BASE, np.uint64), np.full(n, INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    return np.cumprod(powers, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    """64-bit fingerprints of any byte range of a slice in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        size = max(SLICE_BYTES + 1, 1 << (len(data) + 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for every text the number of its first word (one more entry at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = inside[text_starts]
    ends[text_starts[text_starts > 0] - 1] = inside[text_starts[text_starts > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word, and for every text the number of its first word (one more entry at the end).

    Works slice by slice, so memory follows the number of words rather than of bytes.
    """
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, part, own in _cut(data, offsets, SLICE_BYTES):
        start, end, first_word = words(part, own)
        keys.append(Fingerprints(part).of(start, end))
        counts.append(np.diff(first_word))
    return np.concatenate(keys), np.cumsum(np.concatenate(counts))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges as ascending ranges that do not touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return starts[fresh], reach[np.r_[fresh[1:] - 1, len(reach) - 1]]
