"""Context-triggered piecewise hashes: short fingerprints that stay alike when a
text changes in places.

A hash of seven neighbouring bytes decides where a chunk ends, so an edit moves
only the borders near it. Each chunk of the whole text gives one character, however
many there are: repetitive texts have long signatures. A fingerprint has the
mean chunk size as a power of two and the signatures at that size and the next,
so that texts of different lengths meet at a size that they share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.llm.blocks import by_block, in_order, text_bytes
from cohortlift.llm.hashing import Prefix, joined_bytes, mix
from cohortlift.llm.repeats import spread

BLOCK_BYTES = 4 << 20
#: Bytes that decide where a chunk ends.
TRIGGER_BYTES = 7
#: Chunks that a signature has at least, if the text is long enough.
LEAST_CHUNKS = 32
#: Neighbouring chunks that two signatures must share to be alike at all.
COMMON_RUN = 5
FINEST, COARSEST = 2, 40
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of each of the joined texts."""
    prefix = Prefix.of_bytes(data)
    ends = np.arange(TRIGGER_BYTES, len(data) + 1)
    hashes = mix(prefix.grams(TRIGGER_BYTES))
    found = np.flatnonzero(hashes & np.uint64((1 << FINEST) - 1) == 0)
    ends, hashes = ends[found], hashes[found]
    text = np.searchsorted(offsets, ends, side="left") - 1
    inside = ends - TRIGGER_BYTES >= offsets[text]
    ends, hashes, text = ends[inside], hashes[inside], text[inside]
    lowest_bit = hashes & (~hashes + np.uint64(1))
    level = np.where(hashes == 0, COARSEST, np.log2(np.maximum(lowest_bit, 1).astype(np.float64))).astype(np.int64)
    level = np.minimum(level, COARSEST)

    n = len(offsets) - 1
    per_level = np.bincount(text * (COARSEST + 1) + level, minlength=n * (COARSEST + 1)).reshape(n, COARSEST + 1)
    at_least = per_level[:, ::-1].cumsum(axis=1)[:, ::-1]
    size = np.maximum(FINEST, (at_least >= LEAST_CHUNKS).sum(axis=1) - 1)

    def signatures(least: np.ndarray) -> list[str]:
        some = level >= least[text]
        cuts = np.sort(np.concatenate([ends[some], offsets[1:], offsets[:-1]]), kind="stable")
        starts, stops = cuts[:-1], cuts[1:]
        whole = stops > starts
        starts, stops = starts[whole], stops[whole]
        letters = ALPHABET[(mix(prefix.span(starts, stops)) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
        edges = np.searchsorted(starts, offsets).tolist()
        return [letters[a:b] for a, b in zip(edges, edges[1:], strict=False)]

    return [f"{s}:{a}:{b}" for s, a, b in zip(size.tolist(), signatures(size), signatures(size + 1), strict=True)]


def _alike(a: str, b: str) -> float:
    """1 less the insertions and deletions between two signatures as a share of
    their lengths; 0 if they share no run of chunks."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    runs = {a[i : i + run] for i in range(len(a) - run + 1)}
    if not run or not any(b[i : i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    # longest common subsequence with one bit for each place of a
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1, at the chunk sizes they share."""
    if a == b:
        return 1.0
    size, fine, coarse = a.split(":")
    other_size, other_fine, other_coarse = b.split(":")
    step = int(other_size) - int(size)
    if step == 0:
        return max(_alike(fine, other_fine), _alike(coarse, other_coarse))
    if step == 1:
        return _alike(coarse, other_fine)
    return _alike(fine, other_coarse) if step == -1 else 0.0


def _edited(data: np.ndarray, offsets: np.ndarray, following: np.ndarray, following_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of each text; the joined texts whose last half gives way to the
    beginning of the following text; and their offsets."""
    n = len(offsets) - 1
    both = np.concatenate([data, following])
    chars = np.append(np.flatnonzero(both & 0xC0 != 0x80), len(both))
    own, other = np.searchsorted(chars, offsets), np.searchsorted(chars, following_offsets + len(data))
    n_chars = np.diff(own)
    half = n_chars // 2
    starts, stops = np.empty(2 * n, np.int64), np.empty(2 * n, np.int64)
    starts[::2], stops[::2] = offsets[:-1], chars[own[1:] - half]
    stops[::2] = np.where(half > 0, stops[::2], offsets[1:])
    starts[1::2], stops[1::2] = following_offsets[:-1] + len(data), chars[np.minimum(other[:-1] + half, other[1:])]
    length = stops - starts
    return n_chars, both[spread(starts, length)], np.concatenate([[0], np.cumsum(length[::2] + length[1::2])])


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and the same text after a heavy edit: its last
    half, rounded down, gives way to as many first characters of the next text, or
    all of it. The next text has the next smaller doc_id; after the smallest comes
    the greatest.

    ``near_edited`` and ``near_next`` compare a text's fingerprint with that of its
    edited form and of the next text. Equal texts have equal fingerprints. A null
    text counts as empty, a null doc_id as the smallest, and rows with one doc_id
    follow each other by text. An empty table gives an empty one. Other columns are
    ignored.
    """
    blocks = by_block(docs, text_bytes(docs), BLOCK_BYTES)
    # the last text of each block follows the first one of the next block: one row for each block
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    last = blocks.groupBy("block").agg(F.max(key).alias("last"))
    order = Window.orderBy("block")
    last = last.select("last", F.coalesce(F.lead("block").over(order), F.min("block").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("for_block"))
    # broadcast, for else all texts would move once more: two numbers for each BLOCK_BYTES of text, as many as the blocks' bounds
    edges = blocks.join(F.broadcast(last), key == F.col("last")).groupBy("for_block").agg(F.max("text").alias("text"))

    def compare(table: pa.Table, before: pa.Table) -> pa.Table:
        table = in_order(table)
        data, offsets = joined_bytes(table["text"])
        edge, edge_offsets = joined_bytes(before["text"])
        # each text is followed by the one before it in the block
        n = table.num_rows
        following = np.concatenate([edge, data[: offsets[max(n - 1, 0)]]])
        following_offsets = np.concatenate([[0], offsets[:n] + edge_offsets[-1]])
        n_chars, edited, edited_offsets = _edited(data, offsets, following, following_offsets)
        prints = fingerprints(data, offsets)
        edited_prints = fingerprints(edited, edited_offsets)
        nexts = fingerprints(edge, edge_offsets)[:1] + prints[:-1]
        raw, edges_of = edited.tobytes(), edited_offsets.tolist()
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_chars": n_chars,
                "edited_sha256": pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(edges_of, edges_of[1:], strict=False)], pa.string()),
                "fingerprint": pa.array(prints, pa.string()),
                "edited_fingerprint": pa.array(edited_prints, pa.string()),
                "near_edited": pa.array(map(likeness, prints, edited_prints), pa.float64()),
                "near_next": pa.array(map(likeness, prints, nexts), pa.float64()),
            }
        )

    return blocks.groupBy("block").cogroup(edges.groupBy("for_block")).applyInArrow(compare, SCHEMA)
