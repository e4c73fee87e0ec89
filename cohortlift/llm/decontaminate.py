"""Benchmark passages in documents, found by a prefix-filtered set join.

A document holds a window of an item only if it holds all its words, so the
window's rarest word is a sufficient prefix: only places of that word meet the
window. The word's place in the window then fixes where the window would begin,
and the words there decide. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.storage import checkpointed

#: Characters that part words: ASCII without letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rows up to which a table is sent to all executors.
BROADCAST_ROWS = 100_000


def split_words(text: Column) -> Column:
    """Words as they stand; the first and the last may be empty. Null stays null."""
    return F.split(text, SEPARATORS)


def small(word: Column) -> Column:
    return F.translate(word, CAPITALS, SMALL)


def folded(text: Column) -> Column:
    """In lower case, to look words up. It joins more words than A-Z do, and a sigma
    is the same at the end of a word, so that a word is folded alike in any text."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows: item_id, window (its words). A shorter item is one window."""
    words = F.transform(F.filter(split_words(F.col("text")), lambda x: x != ""), small)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    return items.select("item_id", F.explode(starts).alias("at"), "words").select("item_id", F.slice("words", F.col("at"), length).alias("window")).distinct()


def with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window its rarest word in the documents, and its place.

    All documents count. A word that none has is rarest: its window occurs nowhere.
    """
    words = windows.select(F.explode("window").alias("word")).select(folded(F.col("word")).alias("word")).distinct()
    said = docs.select(F.explode(split_words(folded(F.col("text")))).alias("word"))
    counts = said.join(_sized(words), "word").groupBy("word").count()
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "own")).withColumn("word", folded(F.col("own")))
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), F.col("place"), F.col("word"))
    rarest = placed.join(counts, "word", "left").groupBy("item_id", "window").agg(F.min(order).alias("rarest"))
    return rarest.where("rarest.count > 0").select("item_id", "window", F.col("rarest.place").alias("place"), F.col("rarest.word").alias("word"))


def _sized(table: DataFrame) -> DataFrame:
    """The table, to be sent to all executors if it is small, or else shuffled."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """For each document: the windows whose rarest word it has between the same
    neighbours, and where they would begin."""
    words = windows.groupBy("word", "place", "window").agg(F.collect_set("item_id").alias("items"))
    said = docs.select("doc_id", split_words(folded(F.col("text"))).alias("said"))
    # each word with the next and the previous one
    near = F.arrays_zip(F.col("said").alias("word"), F.slice("said", 2, F.greatest(F.size("said"), F.lit(0))).alias("after"), F.concat(F.array(F.lit("")), "said").alias("before"))
    places = said.select("doc_id", F.posexplode(near).alias("at", "here")).select("doc_id", "at", "here.*")
    start = (F.col("at") - F.col("place")).alias("start")
    next_fits = (F.col("place") + 1 == F.size("window")) | (F.col("after") == folded(F.get("window", F.col("place") + 1)))
    last_fits = (F.col("place") == 0) | (F.col("before") == folded(F.get("window", F.col("place") - 1)))
    found = places.join(_sized(words), "word").where("at >= place").where(next_fits & last_fits).select("doc_id", F.struct(start, "window", "items").alias("one"))
    return found.groupBy("doc_id").agg(F.collect_set("one").alias("candidates")).withColumnRenamed("doc_id", "of")


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` with facts on the words that stand inside any benchmark window.

    A window is ``length`` neighbouring words of an item, or a whole shorter item.
    Words are runs of letters, digits and other than ASCII characters, with A-Z in
    lower case. The new columns replace others of their names: n_words, n_hit,
    n_items (with windows in the document), items_sha256 (of their ids, sorted and
    joined by commas) and contaminated. Null texts have no words, and a null doc_id
    is judged like any other; items without words or id match nothing. Repeated rows
    are judged each.
    """
    docs = docs.drop("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    # a null id meets its candidates too
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    texts = docs.select(key.alias("doc_id"), "text")
    windows = with_rarest_word(item_windows(benchmark.where("item_id is not null"), length), texts)
    found = candidates(texts, windows.transform(checkpointed)).transform(checkpointed)
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), split_words(F.col("text")).alias("words"))
    joined = rows.join(_sized(found), F.col("key") == F.col("of"), "left")

    def stands(one: Column) -> Column:
        return F.transform(F.slice("words", one["start"] + 1, F.size(one["window"])), small) == one["window"]

    empty = F.when(F.element_at("words", 1) == "", 1).otherwise(0) + F.when(F.element_at("words", -1) == "", 1).otherwise(0)
    covered = F.flatten(F.transform("found", lambda x: F.sequence(x["start"], x["start"] + F.size(x["window"]) - 1)))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda x: x["items"]))))
    return (
        joined.withColumn("found", F.filter("candidates", stands))
        .withColumns({"items": F.coalesce(items, F.array().cast("array<string>")), "n_hit": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")})
        .select(
            "doc.*",
            F.greatest(F.coalesce(F.size("words") - empty, F.lit(0)), F.lit(0)).cast("long").alias("n_words"),
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )
