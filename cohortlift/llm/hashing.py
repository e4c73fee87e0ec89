"""Polynomial hashes over numpy arrays of bytes or words.

All sums wrap at 64 bits. The base is odd, so it has an inverse and a hash of
any span follows from two prefix sums, wherever the span starts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
LOW32 = np.uint64(0xFFFFFFFF)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``; kept for the next call."""
    if len(_powers[base]) < count:
        values = np.full(max(count, 1 << 20), base, np.uint64)
        values[0] = 1
        _powers[base] = np.cumprod(values)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


class Prefix:
    """Prefix hashes of a sequence; ``span`` hashes any part of it."""

    def __init__(self, values: np.ndarray):
        self._add_up(values * powers(BASE, len(values)))

    def _add_up(self, terms: np.ndarray) -> None:
        self.sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverse = powers(INVERSE, len(terms) + 1)

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> Prefix:
        self = cls.__new__(cls)
        values = BYTE_VALUES[data]
        values *= powers(BASE, len(data))  # in place: texts are long
        self._add_up(values)
        return self

    def span(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def grams(self, length: int) -> np.ndarray:
        """Hashes of every run of ``length`` neighbours."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.inverse[:count]


def joined_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column one after another, and the offsets of
    the texts in them (one more than there are texts). Null is an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in joined texts, and the offset of each
    text's first word. ``is_space``: for each byte value, whether it separates."""
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = ~is_space[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    cut = edges[inside[edges] & inside[edges + 1]]  # one text ends in a word, the next begins with one
    starts[cut] = True
    ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


#: Separators of words: the space and the characters 9 to 13.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
