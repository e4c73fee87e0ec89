"""Repeated strings and passages, against a scan of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cohortlift.llm import repeats
from cohortlift.llm.passage_dedup import remove_repeated_passages
from cohortlift.llm.suffix_dedup import remove_repeated_bytes


def repeated(texts: list[tuple[int, list]], window: int) -> dict[int, list[bool]]:
    seen, out = set(), {}
    for doc_id, items in texts:
        out[doc_id] = [False] * len(items)
        for i in range(len(items) - window + 1):
            one = tuple(items[i : i + window])
            if one in seen:
                out[doc_id][i : i + window] = [True] * window
            seen.add(one)
    return out


@pytest.fixture
def texts() -> list[tuple[int, str | None]]:
    """Texts made up of shared and own parts, with empty, missing and periodic ones."""
    rng = random.Random(3)
    shared = ["".join(rng.choice("ab cdé") for _ in range(300)) for _ in range(4)]
    rows: list[tuple[int, str | None]] = []
    for i in range(60):
        text = "".join(rng.choice("ab cdefgh  ") for _ in range(rng.randint(0, 60)))
        for _ in range(rng.randint(0, 4)):
            start = rng.randint(0, 200)
            text += rng.choice(shared)[start : start + rng.randint(20, 150)] + rng.choice(["", "x", "  "])
        rows.append((i * 7 - 50, None if i % 13 == 0 else "heer " * rng.randint(3, 40) if i % 9 == 0 else text))
    return rows


@pytest.mark.parametrize("block_bytes", [3000, 1 << 22])
def test_repeated_bytes(spark, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 8000)
    data = [(i, list((t or "").encode())) for i, t in texts]
    expected = repeated(data, 40)
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as block", "2 as n_bytes")
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, 40).collect()}
    assert len(got) == len(texts) and sum(map(sum, expected.values())) > 1000
    for doc_id, items in data:
        hit, row = expected[doc_id], got[doc_id]
        kept = bytes(x for x, h in zip(items, hit, strict=True) if not h)
        spans = sum(h and not (i and hit[i - 1]) for i, h in enumerate(hit))
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(items), sum(hit), spans, kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 8000)
    data = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    expected = repeated(data, 12)
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), 12).collect()}
    assert sum(map(sum, expected.values())) > 100
    for doc_id, words in data:
        hit, row = expected[doc_id], got[doc_id]
        assert (row.n_words, row.n_removed, row.kept) == (len(words), sum(hit), " ".join(w for w, h in zip(words, hit, strict=True) if not h))


def test_windows_of_over_255_bytes(spark):
    rng = random.Random(5)
    shared, *own = ("".join(rng.choices("abcdefgh ", k=900)) for _ in range(3))
    texts = [(i, x + shared + x[:50]) for i, x in enumerate(own)]
    expected = repeated([(i, list(t)) for i, t in texts], 600)
    got = {r.doc_id: r.n_removed for r in remove_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string"), 600).collect()}
    assert got == {i: sum(x) for i, x in expected.items()} and got[1] >= 900


def test_stretches_with_one_hash_and_different_items():
    at, alike = np.array([0, 4, 8]), np.zeros(3, np.uint64)
    found = repeats.Stretches(at, at, at, alike, alike)
    once, later = repeats._first_of_equal(found, np.frombuffer(b"abcdabcxabcd", np.uint8), 4)
    assert (once.tolist(), later.tolist()) == ([0, 1], [False, False, True])


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs, 4).collect()) == [0, 0, 7, 7]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
