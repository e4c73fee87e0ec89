"""Jobs that run more than once, and inputs that change between runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlift import jobs
from cohortlift.operators.approx import approx_distinct_by
from cohortlift.operators.drift import feature_drift
from cohortlift.session import new_work_path
from cohortlift.sources.tables import read_cohort


def _recharges_until(spark, sf001, day: dt.date, name: str) -> str:
    """A folder like ``sf001`` whose top-ups end with ``day``."""
    out = new_work_path(spark, name)
    for table in ("offers", "app_events", "consultations", "app_users", "campaigns"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{out}/{table}.parquet")
    feed = spark.read.parquet(f"{sf001}/recharges.parquet").where(F.to_date("recharge_ts") <= F.lit(day))
    feed.write.parquet(f"{out}/recharges.parquet")
    return out


def test_cohort_days_wait_for_their_labels(spark, sf001):
    early = _recharges_until(spark, sf001, dt.date(2026, 1, 14), "early-feed")
    out = new_work_path(spark, "twice-built")
    days = (dt.date(2026, 1, 6), dt.date(2026, 1, 9))
    first, _ = jobs.build_labelled_cohort_into(spark, early, f"{out}/a", f"{out}/qa", *days)
    assert {r[0] for r in first.select("cohort_recharge_date").distinct().collect()} == {dt.date(2026, 1, 6), dt.date(2026, 1, 7)}
    twice, _ = jobs.build_labelled_cohort_into(spark, sf001, f"{out}/a", f"{out}/qa", *days)
    once, _ = jobs.build_labelled_cohort_into(spark, sf001, f"{out}/b", f"{out}/qb", *days)
    late = F.col("cohort_recharge_date") >= F.lit(dt.date(2026, 1, 8))
    assert once.where(late).exceptAll(twice.where(late)).count() == 0
    assert once.count() == twice.count()


def test_merge_takes_rows_that_arrive_late_with_the_marks_timestamp(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/recharges.parquet").where("ingested_at < timestamp_ntz'2025-11-20 00:00:00'")
    mark = raw.agg(F.max("ingested_at")).first()[0]
    last = raw.where(F.col("ingested_at") == F.lit(mark).cast("timestamp_ntz")).limit(1)
    late = last.withColumn("recharge_id", F.lit(-7).cast("long"))
    root = new_work_path(spark, "merge-mark")
    before = jobs.merge_recharge_updates_into(spark, raw, root).count()
    after = jobs.merge_recharge_updates_into(spark, raw.unionByName(late), root)
    assert after.count() == before + 1
    assert after.where("recharge_id = -7").first()["versions"] == 1


def test_distinct_counts_of_small_groups_are_exact(spark):
    rows = spark.range(3000).selectExpr("id % 3 as g", "id % 700 as v")
    assert {r.g: r.users for r in approx_distinct_by(rows, "g", "v").collect()} == {0: 700, 1: 700, 2: 700}


def test_drift_reports_a_feature_that_goes_missing(spark):
    full = spark.createDataFrame([("a",), ("b",)] * 4, "tier string")
    half = spark.createDataFrame([("a",), (None,)] * 4, "tier string")
    row = feature_drift(full, half, [], ["tier"]).first()
    assert (row.train_missing_share, row.predict_missing_share) == (0.0, 0.5)


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text("sessions,amount\n3,700\n")
    schema = spark.createDataFrame([], "amount double, sessions long").schema
    assert read_cohort(spark, str(tmp_path / "in.csv"), "csv", schema).first().asDict() == {"amount": 700.0, "sessions": 3}
