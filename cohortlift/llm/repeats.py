"""Windows of text that also start earlier, found without sending all windows.

A window is a fixed number of neighbouring items (bytes or words) of one text.
Each window picks the sample in it with the least hash: a short run of items.
Equal windows pick the same sample, so only samples need to meet. Neighbouring
windows that pick one sample form a stretch, and the work takes four steps:

1. Each block of documents sends the hash of each stretch's sample to the sample's
   bucket. Of stretches with the same items in a block only the first takes part.
2. The bucket answers for each stretch whether others share its sample.
3. Blocks send the items of those that do to the buckets. A matcher that knows the
   kind of items says which windows are equal, and all but the first of each class
   are repeats.
4. The blocks gather their repeated windows.

A very common passage costs each bucket one entry for each block and distinct
surrounding, not one for each copy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlift.llm.blocks import by_block, in_order, packed, text_bytes, unpacked
from cohortlift.llm.hashing import LOW32, Prefix, mix

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
#: Stretches whose items are compared at once.
COMPARED = 1 << 14
#: Items that the matcher gets at once, or all around one sample: it needs many times their size.
MATCHED = 1 << 20


@dataclass
class Items:
    """The items of a block's texts: hashes of them, the offset of each text's
    first one, and the values that the matcher compares."""

    prefix: Prefix
    offsets: np.ndarray
    values: np.ndarray


@dataclass
class Stretches:
    """Neighbouring windows with one sample: first and last window, the sample's
    place, its hash, and the hash of all items in the windows."""

    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    sample: np.ndarray
    whole: np.ndarray


@dataclass
class Surroundings:
    """Samples with the items around them, sorted by sample, then first
    occurrence. ``text`` has ``before`` + ``after`` items of each from ``start``
    on; the sample opens the later part. ``group`` numbers the samples."""

    group: np.ndarray
    text: np.ndarray
    start: np.ndarray
    before: np.ndarray
    after: np.ndarray


#: Gives two functions of a number of items. The first: class numbers of what
#: follows, from the sample's start on; the second: of what precedes the sample.
Matcher = Callable[[Surroundings, int], tuple[Callable[[int], np.ndarray], Callable[[int], np.ndarray]]]


def stretches(items: Items, window: int, sample: int) -> Stretches:
    """The stretches of all windows in a block, in order."""
    hashes = mix(items.prefix.grams(sample))
    picks = (hashes & ~LOW32) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = 1, window - sample + 1
    while reach < width:
        step = min(reach, width - reach)
        picks = np.minimum(picks[: len(picks) - step], picks[step:]) if len(picks) > step else picks[:0]
        reach += step
    starts, stops = items.offsets[:-1], items.offsets[1:] - window + 1
    long = stops > starts
    change = np.zeros(len(picks) + 1, np.int8)
    change[starts[long]] += 1
    change[stops[long]] -= 1
    valid = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    picks = picks & LOW32
    opens, new = np.zeros(len(picks) + 1, bool), np.zeros(len(picks) + 1, bool)
    opens[starts[long]] = True
    new[0] = True
    new[1:-1] = picks[1:] != picks[:-1]
    first = np.flatnonzero(valid & (new | opens)[:-1])
    closes = new.copy()
    closes[stops[long]] = True
    closes[-1] = True
    last = np.flatnonzero(valid & closes[1:])
    at = picks[first].astype(np.int64)
    whole = items.prefix.span(first, last + window) + mix(((at - first) << 32 | (last - first)).astype(np.uint64))
    return Stretches(first, last, at, hashes[at], mix(whole))


def _first_of_equal(found: Stretches, values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first of each set of equal stretches in a block; whether each is later.
    Hashes only propose equal ones: their items are compared."""
    _, first, group = np.unique(found.whole, return_index=True, return_inverse=True)
    twin = first[group]
    later = twin != np.arange(len(twin))
    length = found.last - found.first + window
    later &= length == length[twin]
    proposed = np.flatnonzero(later)
    for start in range(0, len(proposed), COMPARED):
        some = proposed[start : start + COMPARED]
        differs = values[spread(found.first[some], length[some])] != values[spread(found.first[twin[some]], length[some])]
        if differs.any():
            later[np.repeat(some, length[some])[differs]] = False
    return np.flatnonzero(~later), later


def _answer(sample: np.ndarray) -> np.ndarray:
    """For stretches from all blocks: whether others have the same sample."""
    _, group, count = np.unique(sample, return_inverse=True, return_counts=True)
    return count[group] > 1


def _repeated_windows(around: Surroundings, window: int, matcher: Matcher) -> tuple[np.ndarray, np.ndarray]:
    """Windows equal to one of an earlier entry: the entry, and the items before
    the sample. Windows of one entry differ from each other in the latter."""
    follow, precede = matcher(around, window)
    entries, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for before in range(int(around.before.max(initial=0)) + 1):
        some = np.flatnonzero((around.before >= before) & (around.after >= window - before))
        if len(some) < 2:
            continue
        kinds = follow(window - before)[some].astype(np.uint64) << np.uint64(32) | precede(before)[some].astype(np.uint64)
        _, once = np.unique(kinds, return_index=True)
        later = np.ones(len(some), bool)
        later[once] = False
        entries.append(some[later])
        lengths.append(np.full(later.sum(), before))
    return np.concatenate(entries), np.concatenate(lengths)


def _by_sample(samples: np.ndarray, count: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the entries by sample, then as they come: portions of whole samples with
    about MATCHED items."""
    order = np.argsort(samples, kind="stable")
    new = np.flatnonzero(np.diff(samples[order], prepend=samples[order[:1]] + np.uint64(1)))
    portion = (np.cumsum(count[order]) - count[order])[new] // MATCHED
    cuts = [*new[np.flatnonzero(np.diff(portion, prepend=-1))], len(order)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield order[a:b]


def covered(windows: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether each of ``length`` items lies in one of the spans."""
    change = np.bincount(windows, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def without_repeats(
    docs: DataFrame,
    *,
    window: int,
    sample: int,
    items_of: Callable[[pa.Table], Items],
    matcher: Matcher,
    result: Callable[[pa.Table, Items, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``result`` to each block with its items and, for each item, whether
    a window that also starts earlier (by doc_id, then place) covers it."""
    size = text_bytes(docs)
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    blocks = by_block(docs, size, BLOCK_BYTES)
    length_type = np.min_scalar_type(window)  # holds the items on either side of a sample

    def sent(found: Stretches, once: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
        sample_hash = found.sample[once]
        return packed((mix(sample_hash) % np.uint64(buckets)).astype(np.int64), buckets, sample_hash, once)

    def ask(table: pa.Table) -> pa.Table:
        items = items_of(in_order(table))
        found = stretches(items, window, sample)
        rows = [(bucket, parts[0]) for bucket, parts in sent(found, _first_of_equal(found, items.values, window)[0])]
        return _rows(table["block"][0].as_py(), rows, ("bucket", "sample"))

    def answer(table: pa.Table) -> pa.Table:
        samples, counts = unpacked(table["sample"], np.uint64)
        answers = _answer(samples)
        ends = np.cumsum(counts)
        parts = [answers[e - n : e].tobytes() for e, n in zip(ends, counts, strict=True)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "answers": pa.array(parts, pa.binary())})

    def show(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _rows(0, [], ("bucket", "sample", "entry", "before", "after", "items"))
        block = table["block"][0].as_py()
        items = items_of(in_order(table))
        found = stretches(items, window, sample)
        once, repeated = _first_of_equal(found, items.values, window)
        known = dict(zip(answers["bucket"].to_pylist(), answers["answers"].to_pylist(), strict=True))
        shared = np.zeros(len(found.first), bool)
        for bucket, parts in sent(found, once):
            shared[np.frombuffer(parts[1], np.int64)[np.frombuffer(known[bucket], bool)]] = True
        windows = np.stack([found.first[repeated], found.last[repeated] + window])
        rows = [(-1 - block, None, windows.astype(np.int32).tobytes(), None, None, None)]
        some = np.flatnonzero(shared)
        before, after = found.at[some] - found.first[some], found.last[some] + window - found.at[some]
        bucket_of = (mix(found.sample[some]) % np.uint64(buckets)).astype(np.int64)
        for bucket, (entry,) in packed(bucket_of, buckets, np.arange(len(some))):
            at = np.frombuffer(entry, np.int64)
            values = items.values[spread(found.first[some[at]], before[at] + after[at])]
            rows.append((bucket, found.sample[some[at]].tobytes(), found.at[some[at]].astype(np.int32).tobytes(), before[at].astype(length_type).tobytes(), after[at].astype(length_type).tobytes(), values.tobytes()))
        return _rows(block, rows, ("bucket", "sample", "entry", "before", "after", "items"))

    def match(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(["block", "entry"]).rename_columns(["block", "spans"])
        table = table.sort_by("block")
        samples, counts = unpacked(table["sample"], np.uint64)
        places = unpacked(table["entry"], np.int32)[0].astype(np.int64)
        before = unpacked(table["before"], length_type)[0].astype(np.int64)
        after = unpacked(table["after"], length_type)[0].astype(np.int64)
        values = unpacked(table["items"], value_type)[0]
        start = np.cumsum(before + after) - before - after
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for some in _by_sample(samples, before + after):
            count = before[some] + after[some]
            group = np.cumsum(np.concatenate([[False], np.diff(samples[some]) != 0]))
            around = Surroundings(group, values[spread(start[some], count)], np.cumsum(count) - count, before[some], after[some])
            later, length = _repeated_windows(around, window, matcher)
            found.append((some[later], length))
        entry, length = (np.concatenate(x) for x in zip(*found, strict=True))
        row = np.repeat(np.arange(len(counts)), counts)[entry]
        begin = (places[entry] - length).astype(np.int32)
        blocks_of = table["block"].to_pylist()
        rows = [(blocks_of[i], _merged(np.frombuffer(x, np.int32), window)) for i, (x,) in packed(row, len(counts), begin)]
        return pa.table({"block": pa.array([x[0] for x in rows], pa.int64()), "spans": pa.array([x[1] for x in rows], pa.binary())})

    def gather(table: pa.Table, spans: pa.Table) -> pa.Table:
        if not table.num_rows:
            return empty
        table = in_order(table)
        items = items_of(table)
        found = [np.frombuffer(x, np.int32).reshape(2, -1) for x in spans["spans"].to_pylist()]
        starts, ends = np.concatenate([np.zeros((2, 0), np.int32), *found], axis=1)
        return result(table, items, covered(starts, ends, len(items.prefix.sums) - 1))

    none = pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    value_type = items_of(none).values.dtype.type
    empty = result(none, items_of(none), np.zeros(0, bool))
    asked = blocks.groupBy("block").applyInArrow(ask, "block long, bucket long, sample binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, answers binary")
    shown = (
        blocks.groupBy("block")
        .cogroup(answered.groupBy("block"))
        .applyInArrow(show, "block long, bucket long, sample binary, entry binary, before binary, after binary, items binary")
    )
    matched = shown.groupBy("bucket").applyInArrow(match, "block long, spans binary")
    return blocks.groupBy("block").cogroup(matched.groupBy("block")).applyInArrow(gather, schema)


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of spans, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _merged(begin: np.ndarray, window: int) -> bytes:
    """Starts, then ends, of the spans that windows cover together."""
    begin = np.unique(begin)
    new = np.concatenate([[True], np.diff(begin) > window])
    return np.stack([begin[new], begin[np.concatenate([new[1:], [True]])] + window]).astype(np.int32).tobytes()


def _rows(block: int, rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = {"block": pa.array([block] * len(rows), pa.int64())}
    for i, name in enumerate(names):
        columns[name] = pa.array([x[i] for x in rows], pa.int64() if name == "bucket" else pa.binary())
    return pa.table(columns)
