"""As-of join: each row with the latest event of the same key at or before its time.

Rows and events are sorted together by key and time over all partitions, so that even
one key with most of the events is spread over many tasks.  Within a partition the latest
event is a running maximum; the latest one of all earlier partitions is handed on in a table
of one row for each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.session import shared_dir

_PART = "__asof_part"
_EARLIER = "__asof_earlier"


def in_time_order(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                  event_id: str) -> DataFrame:
    """Rows and events in one table, range-partitioned by key and time (events first at the same
    time) and pinned, with the number of their partition."""
    shared_dir(rows.sparkSession)
    row = F.struct(*rows.columns)
    nothing = F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType)
    found = F.struct(F.col(key).alias("key"), F.col(event_time).alias("at"), F.col(event_id).alias("id"))
    happened = events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(event_time).alias("at"), F.lit(0).alias("kind"),
        F.col(event_id).cast("long").alias("place"), found.alias("event"), nothing.alias("row"))
    asked = rows.select(F.col(key).alias("key"), F.col(row_time).alias("at"), F.lit(1).alias("kind"),
                        F.xxhash64(*rows.columns).alias("place"),
                        F.lit(None).cast(happened.schema["event"].dataType).alias("event"), row.alias("row"))
    # range bounds are sampled, so a second evaluation could cut elsewhere
    return (happened.unionByName(asked).repartitionByRange("key", "at", "kind", "place")
            .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, event_id: str,
                  out_col: str = "latest") -> DataFrame:
    """``rows`` with ``out_col``: a struct (at, id) of the latest event with the same ``key`` whose
    ``event_time`` is not after ``row_time``, NULL if there is none.

    Of events at the same time the one with the greatest ``event_id`` (a whole number) counts.
    Every row stays once; a NULL key has no events.
    """
    staged = in_time_order(rows, events, key, row_time, event_time, event_id)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # the greatest key so far is the only one that can go on in the next partition
    handed_on = (staged.groupBy(_PART).agg(F.max("event").alias("last"))
                 .select(F.col(_PART).alias(_EARLIER), F.max("last").over(before).alias("earlier")))
    here = (Window.partitionBy(_PART, "key").orderBy("at", "kind", "place")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = staged.withColumn("here", F.max("event").over(here)).where("kind = 1") \
        .join(F.broadcast(handed_on), F.col(_PART) == F.col(_EARLIER))
    latest = F.coalesce("here", F.when(F.col("earlier.key") == F.col("key"), F.col("earlier")))
    return joined.select("row.*", latest.alias("__latest")).select(
        *rows.columns, F.when(F.col("__latest").isNotNull(), F.struct("__latest.at", "__latest.id")).alias(out_col))
