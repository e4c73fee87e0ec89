"""Incremental upsert of the top-up feed into a current-state table.

Layout under the state folder::

    data/commit=<n>-<id>/recharge_date=<day>/...   rows of one day as of commit n
    manifests/commit=<n>-<id>/...                  which commit holds each day
    _commits/...                                   one row per commit: number,
                                                   high-water mark, manifest path

A run reads the feed rows ingested after the last high-water mark, builds their
current state, and rewrites only the days it touches: the days of the updates
and the days where the updated recharges currently live.  It writes new day
folders and a new manifest, then appends the commit row.  A run that stops
before its commit leaves the previous commit in force and its files unused, so a
restart neither loses nor applies anything twice.  Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlift.functions.scalar import ntz_literal
from cohortlift.plans.feeds import RECHARGE_COLUMNS, merge_states, recharge_state
from cohortlift.sources.sinks import write_partitions

STATE_COLUMNS = RECHARGE_COLUMNS + ["versions"]


def latest_commit(spark: SparkSession, state_root: str):
    """The last committed row (``version``, ``high_water_mark``, ``manifest``), or None."""
    try:
        return spark.read.parquet(f"{state_root}/_commits").orderBy(F.desc("version")).first()
    except AnalysisException:
        return None


def _day_paths(spark: SparkSession, state_root: str, manifest: str, days: list | None = None) -> list[str]:
    rows = spark.read.parquet(manifest)
    if days is not None:
        rows = rows.where(F.col("recharge_date").isin(days))
    return [f"{state_root}/data/commit={r['commit']}/recharge_date={r['recharge_date']}"
            for r in rows.collect()]


def read_state(spark: SparkSession, state_root: str, days: list | None = None) -> DataFrame | None:
    """The committed current state (optionally only some days), or None before
    the first commit."""
    last = latest_commit(spark, state_root)
    if last is None:
        return None
    paths = _day_paths(spark, state_root, last["manifest"], days)
    if not paths:
        return None
    return (spark.read.option("basePath", f"{state_root}/data").parquet(*paths)
            .select(*STATE_COLUMNS))


def _new_rows(spark: SparkSession, raw: DataFrame, last: Row) -> DataFrame:
    """Rows from the high-water mark on, without those of its instant already merged."""
    mark = ntz_literal(last["high_water_mark"])
    merged = spark.read.schema("row long").parquet(f"{last['manifest']}-mark")
    at_mark = raw.where(F.col("ingested_at") == mark)
    late = at_mark.join(merged, F.xxhash64(*raw.columns) == merged["row"], "left_anti")
    return raw.where(F.col("ingested_at") > mark).unionByName(late)


def merge_into(spark: SparkSession, raw: DataFrame, state_root: str,
               until: dt.datetime | None = None) -> DataFrame | None:
    """Merge feed rows ingested after the stored high-water mark (and up to
    ``until``) into the state under ``state_root``; returns the current state."""
    last = latest_commit(spark, state_root)
    batch = raw if last is None else _new_rows(spark, raw, last)
    if until is not None:
        batch = batch.where(F.col("ingested_at") <= ntz_literal(until))
    mark = batch.agg(F.max("ingested_at")).first()[0]
    if mark is None:
        return read_state(spark, state_root)
    updates = recharge_state(batch).persist()
    touched = {r[0] for r in updates.select("recharge_date").distinct().collect()}
    current = read_state(spark, state_root)
    if current is not None:
        # Days where the updated recharges live now (a new version may move a recharge's day).
        homes = current.select("recharge_id", "recharge_date").join(
            updates.select("recharge_id"), "recharge_id", "left_semi")
        touched |= {r[0] for r in homes.select("recharge_date").distinct().collect()}
        old = read_state(spark, state_root, sorted(touched))
        merged = updates if old is None else merge_states(old, updates)
    else:
        merged = updates
    version = 1 if last is None else last["version"] + 1
    commit = f"{version:06d}-{uuid.uuid4().hex[:8]}"
    write_partitions(merged, f"{state_root}/data/commit={commit}", "recharge_date", "recharge_id",
                     mode="errorifexists")
    written = spark.read.schema(merged.schema).parquet(f"{state_root}/data/commit={commit}").select("recharge_date").distinct()
    new_days = written.withColumn("commit", F.lit(commit))
    manifest = f"{state_root}/manifests/commit={commit}"
    if last is not None:
        kept = spark.read.parquet(last["manifest"]).where(~F.col("recharge_date").isin(sorted(touched)))
        new_days = kept.unionByName(new_days)
    new_days.coalesce(1).write.mode("errorifexists").parquet(manifest)
    # all rows of the mark's instant merged so far: later runs skip them, and no others
    (raw.where(F.col("ingested_at") == ntz_literal(mark)).select(F.xxhash64(*raw.columns).alias("row")).distinct()
     .write.mode("errorifexists").parquet(f"{manifest}-mark"))
    (spark.createDataFrame([(version, mark, manifest)],
                           "version long, high_water_mark timestamp_ntz, manifest string")
     .write.mode("append").parquet(f"{state_root}/_commits"))
    updates.unpersist()
    return read_state(spark, state_root)
