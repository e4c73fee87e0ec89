"""Quality of documents from their text and from where they come.

A logistic classifier, fitted on a bounded sample of labelled documents, gives each
text's own evidence. Evidence gathers by host and by path into posteriors: a site
with few documents stays near the mean of what lies above it, and how near follows
from how much sites differ beyond what chance makes of their documents. A document is
judged by its evidence and what the others of its site say.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.hashing import SPACES, Prefix, joined_bytes, mix, word_bounds
from cohortlift.llm.language import NOT_LETTERS
from cohortlift.llm.storage import checkpointed, with_fields

TEXTS_AT_ONCE = 200
#: Telling words that the classifier knows, at most, and documents that must have one.
WORDS, LEAST_DOCUMENTS = 400, 5
RIDGE = 1.0
#: Bounds of the documents that a higher level counts as.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1e9
BROADCAST_ROWS = 100_000
BYTES = np.arange(256)
CAPITAL = (BYTES >= 65) & (BYTES <= 90)
SMALL = (BYTES >= 97) & (BYTES <= 122)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
SYMBOL = (BYTES > 32) & (BYTES < 127) & ~CAPITAL & ~SMALL & ~DIGIT & ~np.isin(BYTES, [44, 46])


def features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares that describe each text's form; hashes of its words, and whose they are."""
    data, offsets = joined_bytes(texts)
    length = np.maximum(np.diff(offsets), 1)

    def number(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])

    starts, ends, of_text = word_bounds(data, offsets, SPACES)
    hashes = mix(Prefix.of_bytes(data).span(starts, ends))
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[: len(hashes) + 1]
    words = np.maximum(np.diff(of_text), 1)
    capitals = number(CAPITAL)
    form = np.stack(
        [
            number(SYMBOL) / length,
            capitals / np.maximum(capitals + number(SMALL), 1),
            number(DIGIT) / length,
            np.maximum(again[of_text[1:]] - again[np.minimum(of_text[:-1] + 1, of_text[1:])], 0) / words,
            number(BYTES == 124) / words,
        ],
        axis=1,
    )
    data, offsets = joined_bytes(pc.utf8_lower(texts))
    starts, ends, of_text = word_bounds(data, offsets, NOT_LETTERS)
    return np.minimum(form * 10, 3), mix(Prefix.of_bytes(data).span(starts, ends)), np.repeat(np.arange(len(texts)), np.diff(of_text))


@dataclass
class TextClassifier:
    words: np.ndarray
    weights: np.ndarray

    def inputs(self, form: np.ndarray, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        has = np.zeros((len(form), len(self.words)))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            has[text[known], at[known]] = 1
        return np.concatenate([np.ones((len(form), 1)), form, has], axis=1)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Log odds that each text is good."""
        return np.clip(self.inputs(*features(texts)) @ self.weights, -20, 20)


def fit(form: np.ndarray, words: np.ndarray, text: np.ndarray, good: np.ndarray) -> TextClassifier:
    """Choose the words that tell good from bad documents best, by their likelihood
    ratio, and fit a ridge logistic regression with Newton's method."""
    pairs = np.unique(np.stack([words, text.astype(np.uint64)]), axis=1)
    names, at = np.unique(pairs[0], return_inverse=True)
    n, n_good = np.bincount(at, minlength=len(names)), np.bincount(at, good[pairs[1].astype(np.int64)], len(names))
    share, overall = (n_good + 0.01) / (n + 0.02), min(max(good.mean(), 0.01), 0.99)
    ratio = n_good * np.log(share / overall) + (n - n_good) * np.log((1 - share) / (1 - overall))
    ratio[n < LEAST_DOCUMENTS] = 0
    best = np.argsort(-ratio, kind="stable")[:WORDS]
    model = TextClassifier(np.sort(names[best[ratio[best] > 8]]), np.zeros(0))
    x = model.inputs(form, words, text)
    model.weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], RIDGE)
    ridge[0] = 1e-3
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (good - chance) - ridge * model.weights
        bend = (x * (chance * (1 - chance) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        model.weights = model.weights + np.linalg.solve(bend, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int) -> TextClassifier:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of doc_id. Good
    are those of quality 1 that are not toxic."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", ((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "good").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                form, words, text = features(part["text"])
                own = [np.unique(words[text == i]).tobytes() for i in range(len(part))]
                yield pa.RecordBatch.from_arrays([part["good"], pa.array([x.tobytes() for x in form], pa.binary()), pa.array(own, pa.binary())], ["good", "form", "words"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text").mapInArrow(describe, "good boolean, form binary, words binary").collect()
    words = [np.frombuffer(r["words"], np.uint64) for r in rows]
    if not rows:
        return TextClassifier(np.zeros(0, np.uint64), np.zeros(1 + features(pa.array([""]))[0].shape[1]))
    form = np.stack([np.frombuffer(r["form"], np.float64) for r in rows])
    return fit(form, np.concatenate(words), np.repeat(np.arange(len(rows)), list(map(len, words))), np.array([r["good"] for r in rows], float))


def site(source: Column) -> tuple[Column, Column]:
    """Host and path of a source: what stands before its first slash, without a
    scheme, and before its second. A plain name is both; null is the empty name."""
    plain = F.regexp_replace(F.lower(F.coalesce(source, F.lit(""))), "^[a-z]+://", "")
    return F.substring_index(plain, "/", 1), F.regexp_replace(F.substring_index(plain, "/", 2), r"[/?#]+$", "")


def log_odds(chance: Column) -> Column:
    held = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(held / (1 - held))


@dataclass
class Priors:
    """Mean chance of all documents, and the documents that it counts as for a host, and a
    host's mean for a path."""

    mean: float
    host_weight: float
    path_weight: float


def site_counts(judged: DataFrame) -> tuple[DataFrame, Priors]:
    """For each path: documents and the sum of their chances, its host's too; and the priors.

    ``judged`` has host, path and chance of each document. The weights follow from an analysis
    of variance: that of single documents over that of sites, free of what single documents add
    to the latter. Sites that differ no more than chance has it stay at the level above.
    """
    paths = checkpointed(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chance").alias("good"), F.sum(F.col("chance") ** 2).alias("squares")))
    share = F.col("good") ** 2 / F.col("n")
    hosts = checkpointed(paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"), F.count("*").alias("paths"), F.sum("squares").alias("squares"), F.sum(share).alias("by_path"), F.sum(F.col("n") ** 2).alias("n2")))
    by_host = F.sum(F.col("host_good") ** 2 / F.col("host_n"))
    n, good, squares, by_path, by_host, n_paths, n_hosts, path_n2, host_n2 = hosts.agg(F.sum("host_n"), F.sum("host_good"), F.sum("squares"), F.sum("by_path"), by_host, F.sum("paths"), F.count("*"), F.sum(F.col("n2") / F.col("host_n")), F.sum(F.col("host_n") ** 2)).first()
    if not n:
        return paths.join(hosts.select("host", "host_n", "host_good"), "host"), Priors(0.5, 1.0, 1.0)
    single = (squares - by_path) / (n - n_paths) if n > n_paths else math.inf

    def weight(between: float, freedom: int, size: float) -> float:
        spread = (between - freedom * single) / size if freedom and size > 1e-9 else 0.0
        return min(max(single / spread, LEAST_WEIGHT), MOST_WEIGHT) if spread > 0 else MOST_WEIGHT

    priors = Priors(good / n, weight(by_host - good**2 / n, n_hosts - 1, n - host_n2 / n), weight(by_path - by_host, n_paths - n_hosts, n - path_n2))
    return paths.join(hosts.select("host", "host_n", "host_good"), "host"), priors


def prior_of_others(chance: Column, priors: Priors) -> Column:
    """The chance that a site's other documents give to one, by the columns of ``site_counts``."""
    host = (F.col("host_good") - chance + priors.host_weight * priors.mean) / (F.col("host_n") - 1 + priors.host_weight)
    path = (F.col("good") - chance + priors.path_weight * host) / (F.col("n") - 1 + priors.path_weight)
    return F.when(F.col("path") == F.col("host"), host).otherwise(path)


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> DataFrame:
    """``docs`` with two more columns, which replace others of their names: ``quality``,
    the chance that the document is good, and ``keep``, whether it is at least even.

    The classifier learns from at most ``sample`` rows of ``labels`` (doc_id, quality,
    toxic); without any, all texts count alike and are kept. Site counts cover all
    documents. A null text counts as empty, a null source as a site of its own.
    """
    docs = docs.drop("quality", "keep")
    model = train(docs, labels, sample)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                evidence = model.evidence(pc.struct_field(part["doc"], "text"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(evidence, pa.float64())], [*part.schema.names, "evidence"])

    def judged(table: DataFrame) -> DataFrame:
        host, path = site(F.col("source"))
        rows = table.select(F.struct("*").alias("doc"), host.alias("host"), path.alias("path"))
        return rows.mapInArrow(weigh, with_fields(rows, "evidence double")).withColumn("chance", 1 / (1 + F.exp(-F.col("evidence"))))

    sites, priors = site_counts(judged(docs.select("source", "text")))
    sites = checkpointed(sites.drop("host", "squares"))
    few = sites.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    prior = log_odds(prior_of_others(F.col("chance"), priors))
    odds = F.col("evidence") + prior - log_odds(F.lit(priors.mean))
    return (
        judged(docs)
        .join(F.broadcast(sites) if few else sites, "path", "left")
        .select("doc.*", (1 / (1 + F.exp(-odds))).alias("quality"))
        .withColumn("keep", F.col("quality") >= 0.5)
    )
