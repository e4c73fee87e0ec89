"""From raw documents to training tokens: five steps, each written before the next.

Documents of low quality go first, then all but one of each group of near-duplicates,
then those that hold benchmark passages. Personal data is hidden in the rest, which
is encoded at last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.llm.bpe import encoded
from cohortlift.llm.decontaminate import find_contamination
from cohortlift.llm.near_duplicates import keep_one_of_each
from cohortlift.llm.personal_data import hide_personal_data
from cohortlift.llm.quality import judge_quality
from cohortlift.llm.queries import table, tokenizer
from cohortlift.session import new_work_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return judge_quality(docs, table(spark, sf_dir, "labels")).where("keep").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    return find_contamination(docs, table(spark, sf_dir, "benchmark")).where("not contaminated").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data hidden in their texts."""
    return hide_personal_data(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, four bytes each."""
    return encoded(docs, tokenizer()).select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("byte-pair encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of a folder; each result is written as Parquet
    to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_path(spark, "corpus")
    for i, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
