"""The text jobs over a folder of ``<table>.parquet``, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.backoff_lm import score_texts
from cohortlift.llm.bpe import encode_and_decode
from cohortlift.llm.clustering import cluster_vectors
from cohortlift.llm.decontaminate import find_contamination
from cohortlift.llm.fuzzy_hash import compare_with_edited
from cohortlift.llm.language import identify_languages
from cohortlift.llm.near_duplicates import near_duplicates
from cohortlift.llm.passage_dedup import remove_repeated_passages
from cohortlift.llm.personal_data import report
from cohortlift.llm.quality import judge_quality
from cohortlift.llm.source_mix import mix_sources
from cohortlift.llm.suffix_dedup import remove_repeated_bytes
from cohortlift.operators.ranking import rank_rows


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size, what repeated 100-byte strings take from it, and the
    digest of the rest."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).drop("kept")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a backoff language model of four fifths of
    the documents, and under word counts alone."""
    return score_texts(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in passages of benchmark items, and in which."""
    found = find_contamination(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.drop("text")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document as its text tells it."""
    return identify_languages(table(spark, data_dir, "documents"), tokenizer())


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, how many of them repeated 20-word passages take, and
    the digest of the rest."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).drop("kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, by its text and its site, and whether
    to keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judge_quality(docs, table(spark, data_dir, "labels")).drop("text")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and digest of each document's tokens, and of the text that they
    give again."""
    return encode_and_decode(table(spark, data_dir, "documents"), tokenizer())


def fingerprints_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it stays when half the text changes."""
    return compare_with_edited(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and of which kinds."""
    return report(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of equal texts, its links to similar ones, and its group."""
    return near_duplicates(table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of half as many again as there are takes of each document.
    Sources in the order of their names weigh 3, 1, 2 and so on."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    ranked = rank_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], rank_col="place")
    turn = (F.col("place") - 1) % 3
    weights = ranked.select("source", F.when(turn == 0, 3).when(turn == 1, 1).otherwise(2).alias("weight"))
    return mix_sources(docs, weights, share=1.5, most=2).select("doc_id", "size", "source_size", "target", "taken")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's nearest of eight centroids after ten rounds, and how far all lie from theirs."""
    found, centroids = cluster_vectors(table(spark, data_dir, "embeddings"), k=8, rounds=10)
    total = centroids.agg(F.try_sum("inertia")).scalar().alias("inertia")
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    known = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), total, digest)
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
