"""Katz backoff language model: learned from a corpus and applied to it at once.

Counts lie in two partitioned tables: words by their hash, and pairs of words by
the hash of the first, so that all successors of a word stand together and its
backoff weight can be normalised exactly. Blocks of documents ask the tables for
the words and pairs that they hold, once for each distinct one, and then score
each token: by its discounted pair count if the pair was seen, else by the
preceding word's backoff weight times the token's own probability.

With order 3 the same happens once more, for triples after the two words before
a token: the pairs' probabilities are then what the triples back off to.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.blocks import by_block, in_order, packed, text_bytes
from cohortlift.llm.hashing import SPACES, Prefix, joined_bytes, mix, word_bounds

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
#: Pair counts up to this one get a Good-Turing discount.
DISCOUNTED = 5
START, END = np.uint64(1), np.uint64(2)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of one value in each packed column.
WIDTHS = {"words": 8, "first": 8, "successors": 4, "low": 4, "high": 1, "totals": 4, "counts": 4, "contexts": 8 * (3 + DISCOUNTED), "lower": 8, "learned": 1}
SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def folds(doc_ids: list[int | None], count: int) -> np.ndarray:
    """The fold of each document: the CRC-32 of its id as text, modulo ``count``."""
    return np.array([zlib.crc32(b"" if x is None else str(x).encode()) % count for x in doc_ids], np.int64)


class Tokens:
    """A block's tokens: each text's words, then one end, after a start that is
    context only. ``words`` has the distinct hashes, ``ids`` the places in it."""

    def __init__(self, table: pa.Table, n_folds: int, held_out_fold: int):
        data, offsets = joined_bytes(table["text"])
        data = LOWER[data]
        starts, ends, of_text = word_bounds(data, offsets, SPACES)
        count = np.diff(of_text) + 2
        self.doc = np.repeat(np.arange(len(count)), count)
        close = np.cumsum(count)
        hashes = np.full(len(self.doc), END, np.uint64)
        inner = np.ones(len(hashes), bool)
        inner[close - 1] = inner[close - count] = False
        hashes[close - count] = START
        hashes[inner] = mix(Prefix.of_bytes(data).span(starts, ends)) | np.uint64(4)
        self.words, self.ids = np.unique(hashes, return_inverse=True)
        self.held_out = folds(table["doc_id"].to_pylist(), n_folds) == held_out_fold
        self.learned = ~self.held_out[self.doc]
        self.scored = hashes != START
        self.word_counts = np.bincount(self.ids[self.learned & self.scored], minlength=len(self.words)).astype(np.uint32)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs: first word, second word, learned count; each token's pair."""
        second = np.flatnonzero(self.scored)
        keys = self.ids[second - 1] * len(self.words) + self.ids[second]
        keys, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place[self.learned[second]], minlength=len(keys)).astype(np.uint32)
        return *np.divmod(keys, len(self.words)), counts, place


    def triples(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct triples by the pairs of their first and of their last two words, given each
        token's pair; learned count; each token's triple (-1: only the start precedes it)."""
        scored = np.flatnonzero(self.scored)
        later = np.flatnonzero(self.scored[scored - 1])
        width = int(pair.max()) + 1
        keys, found = np.unique(pair[later - 1] * width + pair[later], return_inverse=True)
        counts = np.bincount(found[self.learned[scored[later]]], minlength=len(keys)).astype(np.uint32)
        place = np.full(len(scored), -1)
        place[later] = found
        return *np.divmod(keys, width), counts, place


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """The factor for each pair count 0 to DISCOUNTED by Katz's form of Good-Turing;
    where the numbers of such pairs allow none, half a count is taken off."""
    n = np.append(0.0, count_of_counts[: DISCOUNTED + 1].astype(float))
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        found = ((r + 1) * n[2:] / (r * n[1:-1]) - tail) / (1 - tail)
    fair = np.isfinite(found) & (found > 0) & (found < 1)
    return np.append(1.0, np.where(fair, found, (r - 0.5) / r))


def backed_off(counts: np.ndarray, context: np.ndarray, facts: np.ndarray, lower: np.ndarray, lower_of_seen: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Katz probabilities: the discounted share of what was seen after a context, else the
    context's weight times the ``lower`` order's probability.

    ``context`` is each entry's row in ``facts``, and ``lower_of_seen`` what the lower order gives
    to all that was seen after each context. The weights make the probabilities sum to one.
    """
    total, singles = facts[:, 0], facts[:, 3:]
    freed = singles @ (np.arange(1, DISCOUNTED + 1) * (1 - factor[1:]))
    # a context whose successors are all frequent frees nothing: one more count stands for the rest
    more = (freed <= 0) & (total > 0)
    total, freed = total + more, freed + more
    weight = np.where(total > 0, freed / np.maximum(total, 1) / (1 - lower_of_seen), 1.0)
    discounted = counts * np.where(counts <= DISCOUNTED, factor[np.minimum(counts, DISCOUNTED)], 1.0)
    return np.where(counts > 0, discounted / np.maximum(total[context], 1), weight[context] * lower)


def score_texts(docs: DataFrame, n_folds: int = 5, held_out_fold: int = 1, order: int = 2) -> DataFrame:
    """Score every whole text with a model of the documents outside one fold.

    Tokens are words between blanks, with A-Z in lower case, and one end for each
    text. ``score`` is the base-10 logarithm of the model's probability of the text;
    ``base_score`` is that of word counts alone, with half a count added for each
    known word and one unknown. The model never gives a token a zero chance, and
    its chances after each word sum to one over the known words and one unknown.
    ``order`` is the length of the longest word sequences counted, 2 or 3.

    A null text counts as empty and has the end only. A null doc_id falls into
    fold 0. Repeated rows count and are scored each. Other columns are ignored.
    """
    if order not in (2, 3):
        raise ValueError(f"order must be 2 or 3, not {order}")
    size = text_bytes(docs)
    blocks = by_block(docs, size, BLOCK_BYTES)
    buckets = max(1, math.ceil(size / BUCKET_BYTES))

    def bucket_of(words: np.ndarray) -> np.ndarray:
        return (mix(words) % np.uint64(buckets)).astype(np.int64)

    def tokens_of(table: pa.Table) -> Tokens:
        return Tokens(in_order(table), n_folds, held_out_fold)

    def count_words(table: pa.Table) -> pa.Table:
        tokens = tokens_of(table)
        rows = [(i, *x) for i, x in packed(bucket_of(tokens.words), buckets, tokens.words, tokens.word_counts)]
        return _table(table["block"][0].as_py(), rows, ("bucket", "words", "counts"))

    def total_words(table: pa.Table) -> pa.Table:
        words, lengths = unpacked(table["words"], np.uint64)
        place = np.unique(words, return_inverse=True)[1]
        totals = np.bincount(place, unpacked(table["counts"], np.uint32)[0])[place].astype(np.uint32)
        return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": _split(totals, lengths)})

    def word_stats(table: pa.Table) -> pa.Table:
        words, _ = unpacked(table["words"], np.uint64)
        counts, _ = unpacked(table["counts"], np.uint32)
        return pa.table({"tokens": [int(counts.sum())], "known": [len(np.unique(words[counts > 0]))]})

    def questions(keys: np.ndarray, context: np.ndarray, asked: np.ndarray, words: np.ndarray, lower: np.ndarray, counts: np.ndarray) -> list[tuple]:
        """A row for each bucket: its contexts, by their ``keys``, and the words after them that are asked for."""
        rows = []
        # the hashes' upper 40 bits ascend after each context, and what wasn't learned here is 0: both take less space
        words, lower = words >> np.uint64(24), lower * (counts > 0)
        columns = (context, asked, words.astype(np.uint32), (words >> np.uint64(32)).astype(np.uint8), lower, counts)
        for bucket, parts in packed(bucket_of(keys[context]), buckets, *columns):
            some, place = np.unique(np.frombuffer(parts[0], np.int64), return_inverse=True)
            wanted = np.frombuffer(parts[1], bool)
            successors = np.bincount(place[wanted], minlength=len(some)).astype(np.uint32)
            values = [np.frombuffer(x, column.dtype)[wanted].tobytes() for x, column in zip(parts[2:], columns[2:], strict=True)]
            rows.append((bucket, keys[some].tobytes(), successors.tobytes(), *values))
        return rows

    def count_pairs(table: pa.Table, totals: pa.Table) -> pa.Table:
        names = ("bucket", "first", "successors", "low", "high", "totals", "counts")
        if not table.num_rows:
            return _table(0, [], names)
        tokens = tokens_of(table)
        known = _placed(bucket_of(tokens.words), buckets, totals, "totals", np.uint32)
        first, second, counts, _ = tokens.pairs()
        words = tokens.words[second]
        rows: list[tuple] = [(-1 - table["block"][0].as_py(), None, None, None, None, known.tobytes(), None)]
        # no pair with an unknown second word was learned, so only its first word matters
        rows += questions(tokens.words, first, known[second] > 0, words, known[second], counts)
        return _table(table["block"][0].as_py(), rows, names)

    def merged(table: pa.Table):
        first, _ = unpacked(table["first"], np.uint64)
        successors, _ = unpacked(table["successors"], np.uint32)
        first, context = np.unique(first, return_inverse=True)
        context = np.repeat(context, successors)
        low, lengths = unpacked(table["low"], np.uint32)
        pairs = low.astype(np.uint64) | unpacked(table["high"], np.uint8)[0].astype(np.uint64) << np.uint64(32)
        _, once, place = np.unique(mix(pairs ^ mix(first[context])), return_index=True, return_inverse=True)
        counts = np.bincount(place, unpacked(table["counts"], np.uint32)[0]).astype(np.int64)
        return context, once, place, counts, lengths

    def pair_stats(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return pa.table({"seen": pa.array([], pa.list_(pa.int64()))})
        counts = merged(table)[3]
        return pa.table({"seen": [np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].tolist()]})

    def total_pairs(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return _table(table["block"][0].as_py(), [(table["bucket"][0].as_py(), unpacked(table["totals"], np.uint32)[0].tobytes(), None)], ("bucket", "counts", "contexts"))
        return answered(table, unpacked(table["totals"], np.uint32)[0])

    def answered(table: pa.Table, lower: np.ndarray) -> pa.Table:
        """The count of each word asked for, and the facts of each context: how often it was
        followed, by how many words, their ``lower`` values, and how many came 1, 2, ... times."""
        context, once, place, counts, lengths = merged(table)
        seen = counts > 0
        of, how_often = context[once][seen], counts[seen]
        # only blocks that learned a pair send its lower value, and all of them the same
        lower_of = np.zeros(len(counts), lower.dtype)
        np.maximum.at(lower_of, place, lower)
        asked, asked_lengths = unpacked(table["first"], np.uint64)
        asked_words, asked_place = np.unique(asked, return_inverse=True)
        n = len(asked_words)
        facts = [np.bincount(of, how_often, n), np.bincount(of, minlength=n), np.bincount(of, lower_of[seen], n)]
        facts += [np.bincount(of[how_often == r], minlength=n) for r in range(1, DISCOUNTED + 1)]
        contexts = np.stack(facts, axis=1).astype(np.float64)[asked_place]
        return pa.table(
            {
                "block": table["block"],
                "bucket": table["bucket"],
                "counts": _split(counts[place].astype(np.uint32), lengths),
                "contexts": _split(contexts, asked_lengths),
            }
        )

    def of_pairs_in(tokens: Tokens, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's learned count; each pair's learned count and probability."""
        stats = answers["stats"][0].as_py()
        n_tokens, n_known = stats["tokens"] or 0, stats["known"] or 0
        own = answers.filter(pc.less(answers["bucket"], 0))
        answers = answers.filter(pc.greater_equal(answers["bucket"], 0))
        known = unpacked(own["counts"], np.uint32)[0]
        base = base_chances(known, n_tokens, n_known)
        first, second, _, _ = tokens.pairs()
        counts, asked = np.zeros(len(first), np.uint32), known[second] > 0
        counts[asked] = _placed(bucket_of(tokens.words[first[asked]]), buckets, answers, "counts", np.uint32)
        some, context = np.unique(first, return_inverse=True)
        facts = _placed(bucket_of(tokens.words[some]), buckets, answers, "contexts", np.dtype((np.float64, 3 + DISCOUNTED)))
        lower_of_seen = (facts[:, 2] + 0.5 * facts[:, 1]) / (n_tokens + 0.5 * (n_known + 1))
        return known, counts, backed_off(counts, context, facts, base[second], lower_of_seen, discounts(np.array(stats["seen"])))

    def scored_rows(table: pa.Table, tokens: Tokens, stats: dict, known: np.ndarray, chance: np.ndarray) -> pa.Table:
        """The result for a block, from the probability of each of its tokens."""
        n_tokens, n_known = stats["tokens"] or 0, stats["known"] or 0
        doc, ids, n = tokens.doc[tokens.scored], tokens.ids[tokens.scored], table.num_rows
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": tokens.held_out,
                "n_tokens": np.bincount(doc, minlength=n),
                "n_known": np.bincount(doc[known[ids] > 0], minlength=n),
                "train_tokens": np.full(n, n_tokens),
                "base_score": np.bincount(doc, np.log10(base_chances(known, n_tokens, n_known))[ids], n),
                "score": np.bincount(doc, np.log10(chance), n),
            }
        )

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return no_rows
        table = in_order(table)
        tokens = Tokens(table, n_folds, held_out_fold)
        known, _, chance = of_pairs_in(tokens, answers)
        return scored_rows(table, tokens, answers["stats"][0].as_py(), known, chance[tokens.pairs()[3]])

    def triple_keys(tokens: Tokens) -> np.ndarray:
        first, second, _, _ = tokens.pairs()
        return mix(mix(tokens.words[first]) ^ tokens.words[second])

    def count_triples(table: pa.Table, answers: pa.Table) -> pa.Table:
        names = ("bucket", "first", "successors", "low", "high", "lower", "counts", "learned")
        if not table.num_rows:
            return _table(0, [], names)
        tokens = tokens_of(table)
        known, learned, chance = of_pairs_in(tokens, answers)
        _, second, _, pair = tokens.pairs()
        before, after, counts, _ = tokens.triples(pair)
        # nothing was learned after a pair that wasn't, nor a triple whose last two words weren't
        some = learned[before] > 0
        before, after, counts = before[some], after[some], counts[some]
        rows = [(-1 - table["block"][0].as_py(), None, None, None, None, chance.tobytes(), known.tobytes(), (learned > 0).tobytes())]
        rows += [(*row, None) for row in questions(triple_keys(tokens), before, learned[after] > 0, tokens.words[second[after]], chance[after], counts)]
        return _table(table["block"][0].as_py(), rows, names)

    def total_triples(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(["block", "bucket", "counts"]).append_column("contexts", pa.nulls(table.num_rows, pa.binary())).append_column("lower", table["lower"]).append_column("learned", table["learned"])
        found = answered(table, unpacked(table["lower"], np.float64)[0])
        return found.append_column("lower", pa.nulls(table.num_rows, pa.binary())).append_column("learned", pa.nulls(table.num_rows, pa.binary()))

    def score_triples(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return no_rows
        table = in_order(table)
        tokens = Tokens(table, n_folds, held_out_fold)
        stats = answers["stats"][0].as_py()
        own = answers.filter(pc.less(answers["bucket"], 0))
        answers = answers.filter(pc.greater_equal(answers["bucket"], 0))
        known, learned, of_pairs = (unpacked(own[c], kind)[0] for c, kind in (("counts", np.uint32), ("learned", bool), ("lower", np.float64)))
        pair, keys = tokens.pairs()[3], triple_keys(tokens)
        before, after, _, place = tokens.triples(pair)
        chance, some = of_pairs[after], learned[before]
        if some.any():
            before, after = before[some], after[some]
            counts, asked = np.zeros(len(before), np.uint32), learned[after]
            counts[asked] = _placed(bucket_of(keys[before[asked]]), buckets, answers, "counts", np.uint32)
            contexts, context = np.unique(before, return_inverse=True)
            facts = _placed(bucket_of(keys[contexts]), buckets, answers, "contexts", np.dtype((np.float64, 3 + DISCOUNTED)))
            chance[some] = backed_off(counts, context, facts, of_pairs[after], facts[:, 2], discounts(np.array(stats["seen"])))
        # the first word of a text has the start alone before it
        return scored_rows(table, tokens, stats, known, np.where(place < 0, of_pairs[pair], np.append(chance, 1.0)[place]))

    def count_of_counts(sequences: DataFrame):
        """How many different pairs or triples were learned once, twice and so on."""
        seen = sequences.groupBy("bucket").applyInArrow(pair_stats, "seen array<long>")
        return seen.agg(F.array(*[F.coalesce(F.sum(F.col("seen")[i]), F.lit(0)) for i in range(DISCOUNTED + 1)])).scalar()

    no_rows = pa.table({x: [] for x in ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")})
    words = blocks.groupBy("block").applyInArrow(count_words, "block long, bucket long, words binary, counts binary")
    totals = words.groupBy("bucket").applyInArrow(total_words, "block long, bucket long, totals binary")
    pairs = (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(count_pairs, "block long, bucket long, first binary, successors binary, low binary, high binary, totals binary, counts binary")
    )
    answers = pairs.groupBy("bucket").applyInArrow(total_pairs, "block long, bucket long, counts binary, contexts binary")
    of_words = words.groupBy("bucket").applyInArrow(word_stats, "tokens long, known long").agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("known").alias("known")))
    answers = answers.withColumns({"of_words": of_words.scalar(), "seen": count_of_counts(pairs)}).select(
        "block", "bucket", "counts", "contexts", F.struct("of_words.tokens", "of_words.known", "seen").alias("stats")
    )
    if order == 2:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCHEMA)
    triples = (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(count_triples, "block long, bucket long, first binary, successors binary, low binary, high binary, lower binary, counts binary, learned binary")
    )
    answers = triples.groupBy("bucket").applyInArrow(total_triples, "block long, bucket long, counts binary, contexts binary, lower binary, learned binary")
    answers = answers.withColumns({"of_words": of_words.scalar(), "seen": count_of_counts(triples)}).select(
        "block", "bucket", "counts", "contexts", "lower", "learned", F.struct("of_words.tokens", "of_words.known", "seen").alias("stats")
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_triples, SCHEMA)


def base_chances(known: np.ndarray, n_tokens: int, n_known: int) -> np.ndarray:
    return (known + 0.5) / (n_tokens + 0.5 * (n_known + 1))


def _squeezed(parts: list[bytes | None], width: int) -> pa.Array:
    """Arrays of values ``width`` bytes wide. Counts are mostly small, so they travel
    in a fraction of their size, first bytes of all values together."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return pa.array([None if x is None else squeeze(np.frombuffer(x, np.uint8).reshape(-1, width).T.tobytes()) for x in parts], pa.binary())


def unpacked(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of a column joined, and the number of entries of each."""
    restore, width = zstandard.ZstdDecompressor().decompress, np.dtype(kind).itemsize
    parts = [np.frombuffer(restore(x), np.uint8).reshape(width, -1).T.tobytes() for x in column.to_pylist() if x is not None]
    return np.frombuffer(b"".join(parts), kind), np.array([len(x) // width for x in parts], np.int64)


def _split(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    return _squeezed([values[b - n : b].tobytes() for b, n in zip(ends, lengths, strict=True)], values[:1].nbytes or 1)


def _placed(bucket: np.ndarray, buckets: int, answers: pa.Table, column: str, kind) -> np.ndarray:
    """Answers from all buckets, in the order in which the block asked."""
    order = np.argsort(bucket, kind="stable")
    answers = answers.sort_by("bucket")
    found, _ = unpacked(answers[column], kind)
    out = np.empty_like(found)
    out[order] = found
    return out


def _table(block: int, rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = {"block": pa.array([block] * len(rows), pa.int64())}
    for i, name in enumerate(names):
        columns[name] = pa.array([x[i] for x in rows], pa.int64()) if name == "bucket" else _squeezed([x[i] for x in rows], WIDTHS[name])
    return pa.table(columns)
