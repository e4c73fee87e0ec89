"""Credit for clicks, waits until the next top-up and late changes, worked out by hand or night by night."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from cohortlift.operators.asof import in_time_order, latest_before
from cohortlift.plans import conversions

DAY = dt.date(2026, 1, 10)


def with_times(table, *names):
    return table.withColumns({c: F.col(c).cast("timestamp_ntz") for c in names})


def test_top_ups_are_credited_to_the_latest_click_of_a_day(spark):
    clicks = with_times(spark.createDataFrame([
        (1, 1, "2026-01-01 10:00:00", "notification_click"), (1, 1, "2026-01-01 10:00:00", "notification_click"),
        (2, 1, "2026-01-01 10:00:00", " Notification_CLICK"), (3, 1, "2026-01-01 11:00:00", "screen_view"),
        (4, 2, "2026-01-02 00:00:00", "notification_click"), (5, None, "2026-01-02 00:00:00", "notification_click"),
        (6, 3, "2026-01-03 23:00:00", "notification_click"), (7, 3, "2026-01-04 01:00:00", "notification_click"),
    ], "event_id long, user_id long, event_ts string, event_type string"), "event_ts")
    top_ups = with_times(spark.createDataFrame([
        (1, 1, "2026-01-01 10:00:00", 100.0), (2, 1, "2026-01-02 09:59:59.999999", 50.0),
        (3, 1, "2026-01-02 10:00:00", 7.0),       # exactly 24 hours after the click
        (4, 2, "2026-01-01 23:59:59", 9.0),       # before the click
        (5, 3, "2026-01-04 00:30:00", 20.0), (6, 4, "2026-01-03 12:00:00", 1.0),
    ], "recharge_id long, user_id long, recharge_ts string, amount double"), "recharge_ts")
    found = sorted(map(tuple, conversions.notification_conversions(top_ups, clicks).collect()))
    assert found == [(dt.date(2026, 1, 1), 2, 1, 0.5, 2, 150.0), (dt.date(2026, 1, 2), 1, 0, 0.0, 0, 0.0),
                     (dt.date(2026, 1, 3), 1, 1, 1.0, 1, 20.0), (dt.date(2026, 1, 4), 1, 0, 0.0, 0, 0.0)]
    assert conversions.notification_conversions(top_ups, clicks.limit(0)).collect() == []


def test_one_very_active_user_is_spread_over_tasks(spark):
    rng = random.Random(1)
    clicks = [(i, 7 if i % 2 else rng.randrange(20), rng.randrange(5000)) for i in range(4000)]
    asked = [(i, 7 if i % 2 else rng.randrange(22), rng.randrange(5000)) for i in range(3000)] + [(3000, None, 9)]
    events = spark.createDataFrame(clicks, "event_id long, user_id long, clicked long")
    rows = spark.createDataFrame(asked, "id long, user_id long, at long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = in_time_order(rows, events, "user_id", "at", "clicked", "event_id")
        sizes = [r["count"] for r in parts.where("key = 7").groupBy("__asof_part").count().collect()]
        found = latest_before(rows, events, "user_id", "at", "clicked", "event_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) >= 4 and max(sizes) < sum(sizes) / 2
    wanted = {i: max(((t, e) for e, u, t in clicks if u == user and t <= at), default=None) for i, user, at in asked}
    assert {r.id: r.latest and tuple(r.latest) for r in found} == wanted
