"""Mixes of documents whose sources have given shares, without sorting documents.

Every document has a hash. A source's words are added up by ranges of it, and a share
of the source is a threshold: the documents below take part. Where the threshold falls
inside a range, only that range is added up again by finer ones, until a single hash is
left. A larger share has a higher threshold, so it holds all documents of a smaller one.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.llm.storage import checkpointed

WORDS = r"[^\x20\x09-\x0D]+"
#: A range of hashes is parted by so many bits at once, of HASH_BITS in all.
STEP_BITS, HASH_BITS = 12, 60
#: Sources up to which their table is sent to all executors.
BROADCAST_ROWS = 100_000


def n_words(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def place(*columns: str) -> Column:
    """A document's hash, which decides when it takes part."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, size, weight) with the words that each gives: ``share`` of all
    sizes by weight, but at most ``most`` times its own size. What is above goes to the
    others by weight, until none is above."""
    budget = share * (sources.agg(F.sum("size")).first()[0] or 0)
    limit, level = most * F.col("size"), None
    full, words, weight = -1, 0.0, None
    while True:
        above = F.lit(False) if level is None else limit <= F.col("weight") * level
        row = sources.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, words, weight = row[0], row[1] or 0.0, row[2]
        level = (budget - words) / weight
    given = F.lit(0.0) if level is None else F.least(limit, F.greatest(F.lit(0.0), F.col("weight") * level))
    return sources.withColumn("target", given.cast("double"))


def thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` (source, size, target) with ``whole``, how often each document is taken
    at least, and ``below``: documents whose hash is less are taken once more.

    ``sizes`` has source, size and place of each document.
    """
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    asked = sources.withColumn("whole", whole.cast("long"))
    left = F.col("target") - F.col("whole") * F.col("size")
    # range: the first bits of the hash where the threshold lies; open until one hash is left
    state = checkpointed(asked.select("source", left.alias("left"), F.lit(0).cast("long").alias("range"), F.lit(None).cast("long").alias("below")))
    inside, bits = sizes.where("size > 0"), 0
    while bits < HASH_BITS:
        open_ones = state.where("below is null and left > 0").select(F.col("source").alias("_source"), "left", "range")
        if not open_ones.limit(1).count():
            break
        in_range = F.shiftright("place", HASH_BITS - bits) == F.col("range") if bits else F.lit(True)
        inside = inside.select("source", "size", "place").join(small(open_ones), F.col("source").eqNullSafe(F.col("_source")) & in_range).select("source", "size", "place", "left")
        if bits:
            inside = checkpointed(inside)  # a few thousandths of the rows from the second step on
        bits += STEP_BITS
        part = F.shiftright("place", HASH_BITS - bits).alias("part")
        sums = inside.groupBy("source", part).agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"), F.first("left").alias("left"))
        before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        placed = sums.withColumn("left", F.col("left") - F.coalesce(F.sum("words").over(before), F.lit(0)))
        # the part in which the words run out
        found = placed.where((F.col("left") > 0) & (F.col("left") <= F.col("words")))
        # a single hash is taken if that comes nearer to the target
        end = F.when(F.col("first") == F.col("last"), F.col("first") + (2 * F.col("left") >= F.col("words")).cast("long"))
        found = found.select(F.col("source").alias("_source"), F.col("left").alias("_left"), F.col("part").alias("_part"), end.alias("_below"))
        joined = state.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
        state = checkpointed(joined.select("source", F.coalesce("_left", "left").alias("left"), F.coalesce("_part", "range").alias("range"), F.coalesce("below", "_below").alias("below")))
    ends = state.select(F.col("source").alias("_source"), "below", "range")
    # rounding may leave a trace of words after the last document
    below = F.when(left > 0, F.coalesce("below", F.lit(1 << HASH_BITS))).otherwise(0)
    return asked.join(ends, F.col("source").eqNullSafe(F.col("_source"))).select(*asked.columns, below.alias("below"))


def small(table: DataFrame) -> DataFrame:
    """The table, to be sent to all executors if it has few rows, or else shuffled."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` with size, source_size, target and taken.

    The mix has ``share`` times the words of all documents. Sources give by their weight in
    ``weights`` (source, weight), at most ``most`` times their own words; a source without a
    weight gives nothing. ``size`` is the document's number of words, ``source_size`` that of
    its source, ``target`` what the source should give, and ``taken`` the words that the mix
    takes of the document: it is repeated as a whole, never cut. A source misses its target by
    half a document at most.

    The result depends on doc_id, source and text alone. Null is a source of its own, null texts
    are empty, and rows that are equal in all three are taken together. The new columns replace
    others of their names. An empty table gives an empty one.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    measured = docs.select(F.struct("*").alias("row"), "source", n_words(F.col("text")).alias("size"), place("doc_id", "source", "text").alias("place"))
    sizes = checkpointed(measured.select("source", "size", "place"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    known = totals.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    plan = checkpointed(thresholds(sizes, checkpointed(targets(checkpointed(known), share, most))))
    plan = plan.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "whole", "below")
    times = F.col("whole") + (F.col("place") < F.col("below")).cast("long")
    joined = measured.join(small(plan), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("row.*", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
