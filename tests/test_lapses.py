"""Lapsed users: the stream gives what the whole feed gives at once, however it is cut."""

import datetime as dt

from cohortlift.session import new_work_path
from cohortlift.sources.tables import RECHARGES_SCHEMA
from cohortlift.streaming import lapses

START = dt.datetime(2026, 1, 1, 8)


def deliver(spark, root, rows):
    """Made-up top-ups: (recharge, user, days after the start, status, amount), delivered in one file."""
    count = len(list(spark.read.parquet(f"{root}/feed").inputFiles())) if rows and rows[0][0] > 1 else 0
    feed = [(i, user, START + dt.timedelta(days=day), amount, status, None, None, None, START + dt.timedelta(days=100 + count))
            for i, user, day, status, amount in rows]
    spark.createDataFrame(feed, RECHARGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feed")


def process(spark, root):
    lapses.run_success_changes(spark, f"{root}/feed", f"{root}/out", f"{root}/a", max_files_per_trigger=1).awaitTermination()
    lapses.run_user_lapses(spark, f"{root}/out", f"{root}/b", max_files_per_trigger=1).awaitTermination()


def found(spark, root, **options):
    def days(x):
        return None if x is None else (x - START) / dt.timedelta(days=1)
    return sorted((r.user_id, days(r.last_recharge_ts), days(r.lapsed_at), days(r.returned_at))
                  for r in lapses.read_lapsed_users(spark, f"{root}/out", **options).collect())


def test_lapses_follow_the_feeds_time_and_late_corrections(spark):
    root = new_work_path(spark, "lapses")
    deliver(spark, root, [(1, 1, 0, "success", 5.0), (2, 2, 0, " SUCCESS", 5.0), (3, 3, 1, "success", 5.0), (4, 4, 2, "success", 5.0)])
    process(spark, root)
    assert found(spark, root) == []
    # a failed top-up moves the feed's time to exactly 14 days after the first ones; user 2 returns just in time
    deliver(spark, root, [(5, 9, 14, "failed", 5.0), (6, 2, 14, "success", 5.0)])
    process(spark, root)
    assert found(spark, root) == [(1, 0, 14, None)]
    # user 1 comes back, user 3 topped up in between, and the row says so late; the row of user 4 was another's
    deliver(spark, root, [(7, 1, 20, "success", 5.0), (8, 3, 10, "success", 5.0), (4, 5, 2, "success", 5.0), (9, 1, 30, None, None)])
    process(spark, root)
    assert found(spark, root) == [(1, 0, 14, 20), (2, 14, 28, None), (3, 10, 24, None), (5, 2, 16, None)]
    assert found(spark, root, since=dt.date(2026, 1, 20)) == [(2, 14, 28, None), (3, 10, 24, None)]
    # a reversed top-up takes the lapse after it away and lengthens the one before
    deliver(spark, root, [(6, 2, 14, "reversed", 5.0)])
    process(spark, root)
    assert found(spark, root) == [(1, 0, 14, 20), (2, 0, 14, None), (3, 10, 24, None), (5, 2, 16, None)]
    # fresh checkpoints replay the whole feed: nothing is counted twice
    lapses.run_success_changes(spark, f"{root}/feed", f"{root}/again", f"{root}/c").awaitTermination()
    lapses.run_user_lapses(spark, f"{root}/again", f"{root}/d").awaitTermination()
    assert sorted(map(tuple, lapses.read_lapsed_users(spark, f"{root}/again").collect()), key=str) == sorted(
        map(tuple, lapses.read_lapsed_users(spark, f"{root}/out").collect()), key=str)


def test_an_empty_feed_has_no_lapses(spark):
    root = new_work_path(spark, "no_lapses")
    spark.createDataFrame([], RECHARGES_SCHEMA).write.parquet(f"{root}/feed")
    process(spark, root)
    assert found(spark, root) == []


def test_only_changed_gaps_are_passed_on_without_python_per_user(spark):
    # made-up changes: (recharge, version, day on which it was seen, days after the start)
    known = [(1, 0, 1, 0), (2, 0, 1, 20), (3, 0, 1, 60), (2, 2, 2, 30), (2, 1, 2, 5), (4, 1, 2, 70)]
    at = [(i, v, START + dt.timedelta(days=seen), START + dt.timedelta(days=day)) for i, v, seen, day in known]
    users = spark.createDataFrame([(7, at, START + dt.timedelta(days=2))], "user_id long, changes array<struct<recharge_id long, version long, "
                                  "seen timestamp_ntz, recharge_ts timestamp_ntz>>, newest timestamp_ntz")
    gaps = lapses.changed_gaps(users, lapses.WAIT)
    assert "Python" not in gaps._jdf.queryExecution().toString() and "Pandas" not in gaps._jdf.queryExecution().toString()
    day = lambda x: None if x is None else (x - START).days
    assert sorted((day(r.last_recharge_ts), day(r.returned_at), r.withdrawn) for r in gaps.collect()) == [
        (0, 30, False), (20, None, True), (30, 60, False), (60, None, True), (70, None, False)]
