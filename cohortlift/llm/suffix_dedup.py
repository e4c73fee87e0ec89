"""Removal of repeated byte strings with a hash-compared suffix sort.

Two suffixes are compared by their longest common extension. Binary search over
prefix hashes finds it in a logarithmic number of steps, and a merge sort of all
suffixes that share a sample puts equal beginnings next to each other. Each
extension between neighbours is then checked byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlift.llm.hashing import Prefix, joined_bytes
from cohortlift.llm.repeats import Items, Surroundings, spread, without_repeats

SAMPLE_BYTES = 37
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


class Suffixes:
    """Strings inside one text, each from ``start`` on and ``length`` bytes long."""

    def __init__(self, text: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.text, self.start, self.length = text, start, length
        self.prefix = Prefix.of_bytes(text)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the strings ``a`` and ``b``."""
        at, other = self.start[a], self.start[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        while np.any(low < high):
            middle = (low + high + 1) >> 1
            same = self.prefix.span(at, at + middle) == self.prefix.span(other, other + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the strings ``a`` sort before ``b``; a beginning sorts first."""
        same = self.common(a, b)
        ended = (same == self.length[a]) | (same == self.length[b])
        last = len(self.text) - 1
        by_byte = self.text[np.minimum(self.start[a] + same, last)] < self.text[np.minimum(self.start[b] + same, last)]
        by_length = (self.length[a] < self.length[b]) | (or_equal & (self.length[a] == self.length[b]))
        return np.where(ended, by_length, by_byte)

    def sorted_within(self, group: np.ndarray) -> np.ndarray:
        """Merge sort of the strings of each group; ``group`` ascends."""
        order = np.arange(len(group))
        opens = np.searchsorted(group, group)
        size = np.searchsorted(group, group, side="right") - opens
        width = 1
        while np.any(size > width):
            at = np.flatnonzero(size > width)
            place = at - opens[at]
            run = place // width * width
            other = np.where(run // width % 2 == 0, run + width, run - width)
            low = np.minimum(other, size[at])
            floor, high = low.copy(), np.minimum(other + width, size[at])
            mine, left = order[at], other > run
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                before = self.precedes(order[opens[at[open_]] + middle], mine[open_], ~left[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            merged = order.copy()
            merged[opens[at] + np.minimum(run, other) + (place - run) + (low - floor)] = mine
            order, width = merged, width * 2
        return order

    def shared_with_previous(self, order: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Common beginning of each string in ``order`` and the one before it,
        -1 at the start of a group. Each is checked against the bytes, so that
        equal hashes of different strings only shorten it."""
        shared = np.full(len(order), -1, np.int64)
        near = np.flatnonzero(group[1:] == group[:-1]) + 1
        length = self.common(order[near - 1], order[near])
        differs = self.text[spread(self.start[order[near - 1]], length)] != self.text[spread(self.start[order[near]], length)]
        if differs.any():
            ends = np.cumsum(length)
            wrong = np.flatnonzero(differs)
            pair = np.searchsorted(ends, wrong, side="right")
            np.minimum.at(length, pair, wrong - (ends - length)[pair])
        shared[near] = length
        return shared


def _classes(suffixes: Suffixes, group: np.ndarray):
    """Class numbers of the strings by their first bytes, for any number of bytes."""
    order = suffixes.sorted_within(group)
    shared = suffixes.shared_with_previous(order, group)

    def by_beginning(length: int) -> np.ndarray:
        classes = np.empty(len(order), np.int64)
        classes[order] = np.cumsum((shared < length) | (shared < 0))
        return classes

    return by_beginning


def by_suffix_sort(around: Surroundings, window: int):
    """Classes of what follows each sample, and of what precedes it read backwards."""
    follow = Suffixes(around.text, around.start + around.before, around.after)
    precede = Suffixes(around.text[::-1], len(around.text) - around.start - around.before, around.before)
    return _classes(follow, around.group), _classes(precede, around.group)


def byte_items(table: pa.Table) -> Items:
    data, offsets = joined_bytes(table["text"])
    return Items(Prefix.of_bytes(data), offsets, data)


def _kept(table: pa.Table, items: Items, repeated: np.ndarray) -> pa.Table:
    offsets = items.offsets
    removed = np.concatenate([[0], np.cumsum(repeated)])
    opens = repeated.copy()
    opens[1:] &= ~repeated[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[inner] = repeated[inner]
    spans = np.concatenate([[0], np.cumsum(opens)])
    kept = items.values[~repeated].tobytes()
    ends = (offsets - removed[offsets]).tolist()
    texts = [kept[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed[offsets]),
            "n_spans": np.diff(spans[offsets]),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
            "kept": pa.array(texts, pa.binary()),
        }
    )


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove each byte that a string of ``window`` bytes covers which also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.

    Strings are judged on the input and never span two documents. Returns one row
    for each row of ``docs`` with the kept bytes, which may begin or end inside a
    character. A null text counts as empty; an empty table gives an empty one; a
    null doc_id counts as the smallest, and rows with one doc_id follow each other
    by text. Other columns are ignored.
    """
    return without_repeats(
        docs, window=window, sample=max(1, window * SAMPLE_BYTES // 100), items_of=byte_items, matcher=by_suffix_sort, result=_kept, schema=SCHEMA
    )
