"""Removal of repeated passages of words by seed and extend.

Documents meet on winnowed anchors: the run of words with the least hash in each
window. From each shared anchor the match grows word by word in both directions.
Each step splits the places that still agree, so places in any number of
documents extend together and no pairs are listed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlift.llm.hashing import SPACES, Prefix, joined_bytes, mix, word_bounds
from cohortlift.llm.repeats import Items, Surroundings, without_repeats

SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def by_extension(around: Surroundings, window: int):
    """Grow the match at each anchor by one word at a time, after and before it."""
    words = np.unique(around.text, return_inverse=True)[1].astype(np.int64)
    middle = around.start + around.before

    def grown(reach: np.ndarray, place: int, step: int, limit: int) -> list[np.ndarray]:
        classes = [around.group.astype(np.int64)]
        for i in range(limit):
            some = np.flatnonzero(reach > i)
            pairs = classes[-1][some] << 32 | words[middle[some] + place + i * step]
            new = np.zeros(len(reach), np.int64)
            new[some] = np.unique(pairs, return_inverse=True)[1]
            classes.append(new)
        return classes

    after = grown(around.after, 0, 1, min(window, int(around.after.max(initial=0))))
    before = grown(around.before, -1, -1, int(around.before.max(initial=0)))
    return after.__getitem__, before.__getitem__


def word_items(table: pa.Table) -> Items:
    data, offsets = joined_bytes(table["text"])
    starts, ends, of_text = word_bounds(data, offsets, SPACES)
    words = mix(Prefix.of_bytes(data).span(starts, ends))
    return Items(Prefix(words), of_text, words)


def _kept(table: pa.Table, items: Items, repeated: np.ndarray) -> pa.Table:
    data, offsets = joined_bytes(table["text"])
    starts, ends, of_text = word_bounds(data, offsets, SPACES)
    removed = np.concatenate([[0], np.cumsum(repeated)])
    # words with one space after each, taken from the text in one go
    starts, length = starts[~repeated], (ends - starts)[~repeated] + 1
    stops = np.cumsum(length)
    from_text = np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + length, length)
    out = np.append(data, 32)[from_text].astype(np.uint8)
    out[stops - 1] = 32
    joined = out.tobytes()
    edges = np.concatenate([[0], stops])[of_text - removed[of_text]].tolist()
    texts = [joined[a : max(a, b - 1)] for a, b in zip(edges, edges[1:], strict=False)]
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "n_words": np.diff(of_text),
            "n_removed": np.diff(removed[of_text]),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
            "kept": pa.array(texts, pa.binary()).cast(pa.string()),
        }
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word that a passage of ``window`` words covers which also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.

    Passages are judged on the input and never span two documents. Returns one row
    for each row of ``docs`` with the kept words joined by one space. A null text
    has no words; an empty table gives an empty one; a null doc_id counts as the
    smallest, and rows with one doc_id follow each other by text. Other columns
    are ignored.
    """
    return without_repeats(
        docs, window=window, sample=max(1, window * 3 // 10), items_of=word_items, matcher=by_extension, result=_kept, schema=SCHEMA
    )
