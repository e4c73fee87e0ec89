"""Language of texts from pieces of words, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A
word's chance is the sum over all ways to cut it into pieces, which a forward pass
finds without listing them; the same pass with its reverse gives the expected
piece counts from which the probabilities are learned.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.backoff_lm import folds
from cohortlift.llm.bpe import byte_letters
from cohortlift.llm.hashing import Prefix, joined_bytes, mix, word_bounds
from cohortlift.llm.repeats import spread

#: Bytes that a word has at most, so that its chance can be told from 0. Longer ones are
#: scored in parts of whole characters.
LONGEST_WORD = 32
#: Added to each piece's count, so that no word is impossible.
SMOOTHING = 0.05
#: All bytes but ASCII letters and those of other characters part words.
NOT_LETTERS = ~((np.arange(256) >= 128) | (np.arange(256) | 32 >= 97) & (np.arange(256) | 32 <= 122) & (np.arange(256) < 128))
TEXTS_AT_ONCE = 200
SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double"


#: Pieces are looked up by a polynomial of their bytes, from the last one on.
FACTOR = 0x9E3779B97F4A7C15


@dataclass
class Pieces:
    """Sorted hashes of the pieces, and the numbers of bytes that they have."""

    hashes: np.ndarray
    sizes: list[int]


def as_pieces(pieces: set[bytes]) -> Pieces:
    hashes = set()
    for piece in pieces:
        value = 0
        for byte in reversed(piece):
            value = (value * FACTOR + byte + 1) % (1 << 64)
        hashes.add(value)
    return Pieces(np.array(sorted(hashes), np.uint64), sorted(set(map(len, pieces))))


def vocabulary_pieces(tokenizer: str) -> Pieces:
    """The pieces of a byte-level tokenizer file, and all single bytes."""
    with open(tokenizer, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    values = {letter: i for i, letter in enumerate(byte_letters())}
    pieces = {bytes([i]) for i in range(256)}
    for token in tokens:
        token = token.removesuffix("</w>")
        if 0 < len(token) <= LONGEST_WORD and all(x in values for x in token):
            pieces.add(bytes(values[x] for x in token))
    return as_pieces(pieces)


def parts_of_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in parts of at most LONGEST_WORD bytes, cut between characters: the word,
    start and end of each."""
    word, begin, found = np.arange(len(starts)), starts, []
    while len(word):
        stop = np.minimum(begin + LONGEST_WORD, ends[word])
        for _ in range(3):  # a character has up to four bytes
            stop = stop - ((stop < ends[word]) & (data[np.minimum(stop, len(data) - 1)] & 0xC0 == 0x80))
        found.append((word, begin, stop))
        more = stop < ends[word]
        word, begin = word[more], stop[more]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (word, starts, ends)


def cut_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of texts in lower case, one row of bytes each, padded with
    zeros; for each word of the texts, its row; and its text."""
    data, offsets = joined_bytes(pc.utf8_lower(texts))
    starts, ends, of_text = word_bounds(data, offsets, NOT_LETTERS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(of_text))
    word, begin, stop = parts_of_words(data, starts, ends)
    length = stop - begin
    _, once, row = np.unique(mix(Prefix.of_bytes(data).span(begin, begin + length)), return_index=True, return_inverse=True)
    words = np.zeros((len(once), LONGEST_WORD), np.uint8)
    words[np.repeat(np.arange(len(once)), length[once]), spread(np.zeros(len(once), np.int64), length[once])] = data[spread(begin[once], length[once])]
    return words, row, text[word]


def lengths(words: np.ndarray) -> np.ndarray:
    return np.where(words > 0, np.arange(1, LONGEST_WORD + 1), 0).max(axis=1, initial=0)


def find_pieces(words: np.ndarray, pieces: Pieces) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """For each end and length: the words that have a known piece there, and the piece."""
    length, found = lengths(words), {}
    for end in range(1, int(length.max(initial=0)) + 1):
        some = np.flatnonzero(length >= end)
        value = np.zeros(len(some), np.uint64)
        for size in range(1, min(end, pieces.sizes[-1]) + 1):
            value = value * np.uint64(FACTOR) + words[some, end - size] + np.uint64(1)
            if size in pieces.sizes:
                at = np.minimum(np.searchsorted(pieces.hashes, value), len(pieces.hashes) - 1)
                known = pieces.hashes[at] == value
                found[end, size] = some[known], at[known]
    return found


def forward(found: dict, length: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed chance of each beginning of each word, and of the whole word, for
    each language: a column of ``chances``."""
    sums = np.zeros((LONGEST_WORD + 1, len(length), chances.shape[1]))
    sums[0] = 1
    for (end, size), (words, at) in found.items():
        sums[end, words] += sums[end - size, words] * chances[at]
    return sums, sums[length, np.arange(len(length))]


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and its share of the summed chances; ``und`` and 0 without a letter."""
        words, row, text = cut_words(texts)
        _, whole = forward(find_pieces(words, self.pieces), lengths(words), self.chances)
        logs = np.log(np.maximum(whole, 1e-300))[row]
        total = np.stack([np.bincount(text, logs[:, i], len(texts)) for i in range(len(self.languages))], axis=1)
        shares = np.exp(total - total.max(axis=1, keepdims=True))
        best = total.argmax(axis=1)
        score = 1 / shares.sum(axis=1)
        lettered = np.bincount(text, minlength=len(texts)) > 0
        plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(lettered & ~plain):
            lettered[i] = any(map(str.isalpha, texts[i].as_py()))
        return [self.languages[b] if x else "und" for b, x in zip(best, lettered, strict=True)], np.where(lettered, score, 0.0).tolist()


def learn(counts: dict[str, tuple[list[str], list[int]]], pieces: Pieces, rounds: int = 4) -> LanguageModel:
    """Fit each language's piece chances to its words by expectation maximisation."""
    columns, known = [], len(pieces.hashes)
    for words, how_often in counts.values():
        rows, row, text = cut_words(pa.array(words))
        weight = np.bincount(row, np.array(how_often, float)[text], len(rows))
        found, n = find_pieces(rows, pieces), len(rows)
        chances = np.full((known, 1), 1 / known)
        length = lengths(rows)
        for _ in range(rounds):
            sums, whole = forward(found, length, chances)
            after = np.zeros((LONGEST_WORD + 1, n))
            after[length, np.arange(n)] = 1
            expected = np.full(known, SMOOTHING)
            for (end, size), (some, at) in reversed(found.items()):
                share = chances[at, 0] * after[end, some]
                expected += np.bincount(at, weight[some] * sums[end - size, some, 0] * share / np.maximum(whole[some, 0], 1e-300), known)
                after[end - size, some] += share
            chances = (expected / expected.sum())[:, None]
        columns.append(chances)
    return LanguageModel(list(counts), pieces, np.concatenate(columns, axis=1) if columns else np.zeros((known, 0)))


def identify_languages(docs: DataFrame, tokenizer: str, texts_per_language: int = 1000, n_folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """Predict the language of every whole text.

    The model learns from about ``texts_per_language`` documents of each ``lang``,
    chosen by a hash of doc_id outside one fold; only their text and lang count.
    ``score`` is the language's share, from 0 to 1, if all are equally likely at
    first. A null text, or one without a letter, gives ``und`` and 0, and so do all
    texts if no document has a lang. Repeated rows give repeated results. Other
    columns are ignored.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n_folds
    labelled = docs.where((fold != held_out_fold) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    counts: dict[str, tuple[list[str], list[int]]] = {x: ([], []) for x in sorted(sizes)}
    if sizes:
        share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
        chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
        words = chosen.select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")).where("word != ''")
        for r in words.groupBy("lang", "word").count().toLocalIterator():
            counts[r["lang"]][0].append(r["word"])
            counts[r["lang"]][1].append(r["count"])
    model = learn({k: x for k, x in counts.items() if x[0]}, vocabulary_pieces(tokenizer))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                languages, scores = model.predict(part["text"]) if model.languages else (["und"] * len(part), [0.0] * len(part))
                held_out = folds(part["doc_id"].to_pylist(), n_folds) == held_out_fold
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(held_out), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, SCHEMA)
