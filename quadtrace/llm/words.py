"""Vectorised word hashing over Arrow string columns, for tasks of ``mapInArrow``.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; letters A-Z count as a-z.  Words never cross
rows.  Texts are taken as UTF-8 bytes and in slices of a few MB, so the memory
of a task is bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# For models that should not see punctuation: every ASCII character but letters and digits parts words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]

EXACT_CODE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive row slices; null texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end position of every word; ``separators`` says which bytes part words."""
    space = np.ones(len(data) + 1, bool)
    space[:-1] = separators[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = ~space[:-1]
    end = start.copy()
    start[1:] &= space[:-2] | border[1:-1]
    end &= space[1:] | border[1:]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    # A span's sum is the difference of two prefix sums, shifted back to its start.
    power, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(EXACT_CODE[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words gives its whole word sequence as one shingle; a text
    without words gives an empty set.
    """
    for _, data, offsets in text_slices(column):
        starts, ends = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        n = max(len(hashes) - width + 1, 0)
        rolled = np.zeros(n, np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(BASE) + hashes[k : k + n]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                whole = b - a  # the word count keeps short texts apart from real shingles
                for h in hashes[a:b].tolist():
                    whole = (whole * BASE + h) % 2**64
                yield mix(np.array([whole], np.uint64))
            else:
                yield rolled[:0]
