"""Users who stopped topping up, kept current from the top-up stream.

Two streams, each with keyed state of its own, so that a micro-batch costs what
it holds and not what came before it:

1. ``run_success_changes`` keeps the latest version of every top-up and passes on,
   for each user concerned, when the top-up succeeded, or that it doesn't count;
2. ``run_user_lapses`` keeps what it heard of each user's top-ups and passes on the gaps
   between successful ones that are longer than the allowed wait, open ones included.

A gap becomes a lapse when the feed's own time passes its end.  That needs no
further row of the user: ``read_lapsed_users`` compares all gaps with the latest
top-up time of the feed.  No watermark is set, so a row counts however late it is.
State grows with the number of top-ups and corrections, as any of them may still be corrected.

Layout under the output folder: ``changes/`` (from the first stream to the second),
``clock/`` (latest top-up time of each micro-batch) and ``gaps/`` (versions of each
gap, by the day on which it becomes a lapse).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlift.plans.feeds import latest_versions
from cohortlift.session import is_directory
from cohortlift.sources.sinks import write_partitions
from cohortlift.sources.tables import RECHARGES_SCHEMA
from cohortlift.streaming.runner import read_if_exists, read_stream, start

WAIT = dt.timedelta(days=14)
CHANGE_SCHEMA = "user_id long, recharge_id long, recharge_ts timestamp_ntz, version long"
GAP_SCHEMA = "user_id long, last_recharge_ts timestamp_ntz, returned_at timestamp_ntz, withdrawn boolean, version long, lapse_date date"


def run_success_changes(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_path: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Pass on which top-ups of which users succeeded, and corrections of it."""
    stream = read_stream(spark, source_dir, RECHARGES_SCHEMA, file_glob, max_files_per_trigger)
    latest = latest_versions(stream, F.max("recharge_ts").alias("feed_time"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (F.col("latest.status") == "success") & (F.col("latest.user_id") == F.col("user_id"))
        changes = batch.select("recharge_id", "latest", F.explode("users").alias("user_id")).select(
            "user_id", "recharge_id", F.when(counts, F.col("latest.recharge_ts")).alias("recharge_ts"),
            F.lit(batch_id).cast("long").alias("version"))
        changes.write.mode("append").parquet(f"{out_dir}/changes")
        batch.agg(F.max("feed_time").alias("feed_time")).write.mode("append").parquet(f"{out_dir}/clock")

    return start(latest, handle, checkpoint_path, available_now=available_now, output_mode="update")


def changed_gaps(users: DataFrame, wait: dt.timedelta) -> DataFrame:
    """The gaps that the latest micro-batch opened, closed or took away (``withdrawn``).

    ``users`` has for each user all ``changes`` so far, with the time ``seen`` of the micro-batch
    that brought them, and the ``newest`` of these times.
    """
    known = F.struct("version", "seen", "recharge_ts")
    # versions may come in any order, and again after a restart
    states = users.select("user_id", "newest", F.inline("changes")).groupBy("user_id", "recharge_id").agg(
        F.max(known).alias("now"), F.max(F.when(F.col("seen") < F.col("newest"), known)).alias("before"))
    times = states.select("user_id", F.inline(F.array(
        F.struct(F.lit(True).alias("is_now"), F.col("now.recharge_ts").alias("t")),
        F.struct(F.lit(False).alias("is_now"), F.col("before.recharge_ts").alias("t"))))).where("t is not null").distinct()
    following = F.lead("t").over(Window.partitionBy("user_id", "is_now").orderBy("t"))
    gaps = times.withColumn("back", following).where(F.col("back").isNull() | (F.col("back") > F.col("t") + F.lit(wait)))
    both = gaps.groupBy("user_id", "t").agg(*[F.max(F.when(F.col("is_now") == side, F.struct("back"))).alias(name)
                                              for name, side in (("now", True), ("before", False))])
    return both.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        "user_id", F.col("t").alias("last_recharge_ts"), F.col("now.back").alias("returned_at"), F.col("now").isNull().alias("withdrawn"))


def run_user_lapses(spark: SparkSession, out_dir: str, checkpoint_path: str, wait: dt.timedelta = WAIT,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the gaps of every user current from what :func:`run_success_changes` passes on."""
    if not is_directory(spark, f"{out_dir}/changes"):
        spark.createDataFrame([], CHANGE_SCHEMA).write.mode("append").parquet(f"{out_dir}/changes")
    changes = read_stream(spark, f"{out_dir}/changes", CHANGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    # in a stream, the current time is that of the micro-batch, also if it is run again
    users = changes.withColumn("seen", F.current_timestamp()).groupBy("user_id").agg(
        F.collect_list(F.struct("recharge_id", "version", "seen", "recharge_ts")).alias("changes"), F.max("seen").alias("newest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = changed_gaps(batch, wait).withColumns({"version": F.lit(batch_id).cast("long"), "lapse_date": F.to_date(F.col("last_recharge_ts") + F.lit(wait))})
        write_partitions(rows, f"{out_dir}/gaps", "lapse_date", "user_id", mode="append")

    return start(users, handle, checkpoint_path, available_now=available_now, output_mode="update")


def read_lapsed_users(spark: SparkSession, out_dir: str, since: dt.date | None = None, wait: dt.timedelta = WAIT) -> DataFrame:
    """The lapses so far: the user, the last top-up before the lapse, when the wait was over and
    when the user came back (null: not yet).  With ``since``, only those from that day on are read.
    ``wait`` must be the one that the stream was started with."""
    gaps = read_if_exists(spark, f"{out_dir}/gaps", GAP_SCHEMA)
    if gaps is None:
        gaps = spark.createDataFrame([], GAP_SCHEMA)
    if since is not None:
        gaps = gaps.where(F.col("lapse_date") >= F.lit(since))
    latest = gaps.groupBy("user_id", "last_recharge_ts").agg(F.max(F.struct("version", "withdrawn", "returned_at")).alias("latest"))
    clock = read_if_exists(spark, f"{out_dir}/clock", "feed_time timestamp_ntz")
    now = F.lit(None).cast("timestamp_ntz") if clock is None else clock.agg(F.max("feed_time")).scalar()
    return (latest.where(~F.col("latest.withdrawn"))
            .select("user_id", "last_recharge_ts", (F.col("last_recharge_ts") + F.lit(wait)).alias("lapsed_at"), "latest.returned_at")
            .where(F.col("lapsed_at") <= now))
