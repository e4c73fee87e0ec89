import datetime as dt

from pyspark.sql import functions as F

from cohortlift import jobs
from cohortlift.operators.quality import cohort_column_quality, validate_cohort
from cohortlift.plans import feeds
from cohortlift.session import new_work_path
from cohortlift.sources.tables import read_table


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_clean_plus_quarantine_is_the_distinct_input(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "recharges")
    clean = feeds.ingest_recharges(raw, str(tmp_path / "clean"), str(tmp_path / "q"))
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    assert clean.count() + quarantined.distinct().count() == raw.distinct().count()
    assert spark.read.parquet(str(tmp_path / "clean")).count() == clean.count()
    assert quarantined.where("reason is null").count() == 0


def test_merge_in_batches_equals_merge_at_once(spark, sf001):
    raw = read_table(spark, sf001, "recharges")
    at_once = jobs.merge_recharge_updates_into(spark, raw, new_work_path(spark, "merge_once"))
    root = new_work_path(spark, "merge_batches")
    cuts = [r[0] for r in raw.select(F.percentile_approx("ingested_at", [0.3, 0.7]).alias("q"))
            .select(F.explode("q")).collect()]
    for cut in cuts:
        jobs.merge_recharge_updates_into(spark, raw, root, until=cut)
    jobs.merge_recharge_updates_into(spark, raw, root, until=cuts[0])  # a rerun applies nothing twice
    in_batches = jobs.merge_recharge_updates_into(spark, raw, root)
    assert rows_of(in_batches, ["recharge_id"]) == rows_of(at_once, ["recharge_id"])


def test_restart_after_partial_build_resumes(spark, sf001):
    root = new_work_path(spark, "resume")
    first = dt.date(2026, 1, 5)
    jobs.build_labelled_cohort_into(spark, sf001, f"{root}/c", f"{root}/q", first, first + dt.timedelta(days=2))
    cohort, _ = jobs.build_labelled_cohort_into(spark, sf001, f"{root}/c", f"{root}/q")
    whole, _ = jobs.build_labelled_cohort_into(spark, sf001, f"{new_work_path(spark, 'whole')}/c",
                                               f"{root}/q2")
    key = ["user_id", "cohort_recharge_date"]
    assert rows_of(cohort, key) == rows_of(whole, key)
    assert cohort.select("cohort_recharge_date").distinct().count() == 14


def test_validation_lists_each_broken_rule(spark):
    schema = ("user_id long, cohort_recharge_date date, recharge_amount_on_day double, sessions_last_7d long, "
              "future_recharged long")
    d = dt.date(2026, 1, 5)
    rows = [(1, d, 10.0, 1, 1), (1, d, 11.0, 1, 1), (2, d, -1.0, 1, 2), (None, d, 1.0, 0, 0), (3, None, 1.0, 0, 1)]
    got = sorted((r.user_id or 0, r.reason) for r in validate_cohort(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, "null_user_id"), (1, "duplicate_key"), (1, "duplicate_key"), (2, "bad_label"),
                   (2, "negative_value"), (3, "null_cohort_date")]


def test_column_quality_counts_missing_and_repeats(spark):
    rows = [(1, "", float("nan")), (1, "", float("nan")), (2, "a", 1.0), (3, None, -0.0), (4, "a", 0.0)]
    df = spark.createDataFrame(rows, "k long, c string, x double")
    got = {r.column_name: (r.rows, r.missing, r.distinct_values, r.repeated_rows)
           for r in cohort_column_quality(df).collect()}
    assert got == {"k": (5, 0, 4, 1), "c": (5, 3, 1, 1), "x": (5, 2, 2, 1)}


def test_ingest_rerun_gives_the_same_table(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "recharges")
    for _ in range(2):
        feeds.ingest_recharges(raw, str(tmp_path / "clean"), str(tmp_path / "q"))
    table = spark.read.parquet(str(tmp_path / "clean"))
    assert table.count() == feeds.clean_recharges(raw).count()
    assert table.select("recharge_date").distinct().count() == raw.select(F.to_date("recharge_ts")).distinct().count()


def test_merge_ignores_a_run_stopped_before_its_commit(spark, sf001):
    raw = read_table(spark, sf001, "recharges")
    cut = raw.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    root = new_work_path(spark, "merge_stopped")
    jobs.merge_recharge_updates_into(spark, raw, root, until=cut)
    # Made-up leftovers of a run that wrote its day folders but stopped before committing.
    feeds.recharge_state(raw).limit(50).write.partitionBy("recharge_date").parquet(
        f"{root}/data/commit=000002-stopped0")
    resumed = jobs.merge_recharge_updates_into(spark, raw, root)
    at_once = jobs.merge_recharge_updates_into(spark, raw, new_work_path(spark, "merge_once_b"))
    assert rows_of(resumed, ["recharge_id"]) == rows_of(at_once, ["recharge_id"])


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    from cohortlift.functions.scalar import floor_seconds, hour_start, micros_between
    df = spark.createDataFrame([("2026-03-08 02:30:00.123456", "2026-03-08 03:10:00")], "a string, b string") \
        .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(hour_start("a").cast("string").alias("h"), micros_between("a", "b").alias("us"),
                          floor_seconds(micros_between("b", "a")).alias("back")).first()
            assert (r.h, r.us, r.back) == ("2026-03-08 02:00:00", 2_399_876_544, -2400)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
