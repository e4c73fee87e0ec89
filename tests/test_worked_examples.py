"""Feature jobs on a few rows whose results are worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlift.operators import quality
from cohortlift.plans import feeds

DAY = dt.date(2026, 1, 10)
KEYS = "user_id long, cohort_recharge_date date"


def events(spark, rows):
    table = spark.createDataFrame(rows, "event_id long, user_id long, event_ts string, event_type string, session_id string")
    return table.withColumn("event_ts", F.col("event_ts").cast("timestamp_ntz"))


def test_sessions_count_each_event_once(spark):
    feed = events(spark, [
        (1, None, "2026-01-05 23:59:59.9", "app_launch", "s"), (1, None, "2026-01-05 23:59:59.9", "app_launch", "s"),
        (2, 7, "2026-01-06 00:00:01.8", "SCREEN_VIEW ", "s"), (3, 5, "2026-01-06 00:00:00", "purchase", "s"),
        (4, 5, "2026-01-06 00:00:00", "app_launch", None), (5, None, "2026-01-07 00:00:00", "screen_view", "t"),
    ])
    found = {r.session_id: (r.user_id, r.duration_seconds, r.events, r.app_launches, r.screen_views) for r in feeds.session_summary(feed).collect()}
    assert found == {"s": (5, 1, 3, 1, 1), "t": (None, 0, 1, 0, 1)}


def test_a_cohort_may_hold_top_ups_before_signup(spark):
    rows = [(1, DAY, 100.0, -3, 0, 1), (2, DAY, -1.0, 5, 0, 1), (3, DAY, 50.0, 5, -1, 0), (4, DAY, 50.0, 0, 0, 2)]
    export = spark.createDataFrame(rows, KEYS + ", recharge_amount_on_day double, days_since_signup long, sessions_last_7d long, future_recharged long")
    assert sorted((r.user_id, r.reason) for r in quality.validate_cohort(export).collect()) == [
        (2, "negative_value"), (3, "negative_value"), (4, "bad_label")]


def recharges(spark, rows):
    """Made-up successful top-ups: id, user, time, amount, balance after it, offer code."""
    table = spark.createDataFrame(rows, "recharge_id long, user_id long, recharge_ts string, amount double, balance_after double, offer_code string")
    return table.withColumns({"recharge_ts": F.col("recharge_ts").cast("timestamp_ntz"), "recharge_date": F.to_date("recharge_ts"), "status": F.lit("success")})


def test_arrivals_summaries_and_daily_totals(spark):
    feed = recharges(spark, [(1, 1, "2026-01-08 23:00:00", 10.0, None, None), (2, 1, "2026-01-09 01:00:00", 5.0, None, None),
                             (3, 2, "2026-01-08 10:00:00", 2.0, None, None), (4, 3, "2026-01-08 10:00:00", None, None, None)])
    late = feed.withColumn("ingested_at", F.col("recharge_ts") + F.when(F.col("recharge_id") == 3, F.expr("INTERVAL '3601.5' SECOND")).otherwise(F.expr("INTERVAL '3600' SECOND")))
    clicks = events(spark, [(1, 1, "2026-01-08 10:00:00", "x", "s")] * 2).withColumn("received_at", F.col("event_ts") - F.expr("INTERVAL 500 MILLISECONDS"))
    found = {(r.feed, r.arrival_date.day): tuple(r)[2:] for r in feeds.late_arrival_report(late, clicks).collect()}
    # exactly an hour is not late yet; copies count, and a clock that runs ahead gives a negative delay
    assert found == {("recharges", 9): (2, 0, 3600), ("recharges", 8): (2, 1, 3601), ("app_events", 8): (2, 0, -1)}

    states = feed.withColumn("status", F.when(F.col("recharge_id") == 2, "failed").when(F.col("recharge_id") == 3, "pending").otherwise("success"))
    summary = {r.user_id: (r.successful, r.failed, r.amount, r.active_days, r.last_success_ts and r.last_success_ts.hour) for r in feeds.user_recharge_summary(states).collect()}
    assert summary == {1: (1, 1, 10.0, 1, 23), 2: (0, 0, 0.0, 0, None), 3: (1, 0, 0.0, 1, 10)}

    profiles = spark.createDataFrame([(1, "India"), (2, "India")], "user_id long, country string")
    totals = {(r.recharge_date.day, r.country): tuple(r)[2:] for r in feeds.daily_recharge_totals(feed, profiles).collect()}
    assert totals == {(8, "India"): (2, 2, 12.0), (9, "India"): (1, 1, 5.0), (8, None): (1, 1, None)}
