"""Laws the jobs' results must satisfy on the real tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlift import jobs
from cohortlift.sources.tables import distinct_cohort


def test_retention_never_decreases(spark, sf001):
    curve = jobs.cohort_retention_curve(spark, sf001)
    w = Window.partitionBy("cohort_recharge_date").orderBy("days_after")
    drops = curve.withColumn("prev", F.lag("repeaters").over(w)).where(F.col("repeaters") < F.col("prev"))
    assert drops.count() == 0
    assert curve.where((F.col("days_after") < 1) | (F.col("days_after") > 30)).count() == 0


def test_offer_shares_sum_to_one_per_day(spark, sf001):
    sums = jobs.offer_usage_daily(spark, sf001).groupBy("recharge_date").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_segment_rows_cover_the_table(spark, sf001):
    n = distinct_cohort(spark, sf001, "cohort_train").count()
    per_feature = jobs.label_rate_by_segment(spark, sf001).groupBy("feature").agg(F.sum("rows").alias("r"))
    assert {r.r for r in per_feature.collect()} == {n}


def test_collapsed_values_are_few(spark, sf001):
    counts = jobs.collapse_categories(spark, sf001).groupBy("feature").agg(F.count_distinct("value").alias("k"))
    assert counts.where(F.col("k") > 9).count() == 0


def test_one_hot_indicators_sum_to_at_most_one(spark, sf001):
    sums = jobs.one_hot_encode(spark, sf001).groupBy("user_id", "cohort_recharge_date", "feature") \
        .agg(F.sum("indicator").alias("s"))
    assert sums.where(~F.col("s").isin(0, 1)).count() == 0


def test_class_weights_sum_to_half_the_rows(spark, sf001):
    w = jobs.balanced_weights(spark, sf001)
    n = w.count()
    for r in w.groupBy("future_recharged").agg(F.sum("weight").alias("s")).collect():
        assert abs(r.s - n / 2) < 1e-6
