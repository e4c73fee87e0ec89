"""Approximate aggregates stay within their stated bounds; synthetic labels
follow their logistic model."""

import math

from pyspark.sql import functions as F

from cohortlift import jobs
from cohortlift.columns import resolve_roles
from cohortlift.operators.approx import approx_median_fill, approx_score_cutoffs
from cohortlift.sources.tables import distinct_cohort, read_table


def test_distinct_rechargers_within_five_percent_and_exact_when_small(spark, sf001):
    got = {r.recharge_date: r.users for r in jobs.approx_distinct_rechargers_daily(spark, sf001).collect()}
    raw = read_table(spark, sf001, "recharges").where(F.lower(F.trim("status")) == "success")
    exact = {r.d: r.n for r in raw.groupBy(F.to_date("recharge_ts").alias("d"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.05 * n


def test_approx_median_rank_is_near_the_middle(spark, sf001):
    rows = distinct_cohort(spark, sf001, "cohort_train")
    numeric = resolve_roles(rows.schema).numeric
    fills = {r.feature: r.fill_value for r in approx_median_fill(rows, numeric).collect()}
    for f in numeric:
        values = sorted(v for (v,) in rows.select(F.nanvl(F.col(f).cast("double"), F.lit(None))).collect()
                        if v is not None)
        m = len(values)
        lo = sum(1 for v in values if v < fills[f])
        hi = sum(1 for v in values if v <= fills[f])
        assert lo - 0.01 * m <= m / 2 <= hi + 0.01 * m, f


def test_decile_cutoffs_fall_near_their_ranks(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000 / 5000.0).alias("propensity_score"))
    cut = [r.cutoff_score for r in approx_score_cutoffs(df).orderBy("score_decile").collect()]
    assert cut == sorted(cut, reverse=True)
    scores = sorted((r[0] for r in df.collect()), reverse=True)
    for k, c in enumerate(cut, start=1):
        ranks = [i + 1 for i, s in enumerate(scores) if s == c]
        assert any(abs(r - k * 500) <= 50 for r in ranks)


def test_synthetic_labels_follow_their_probabilities(spark, sf001):
    out = jobs.generate_labels(spark, sf001).join(
        distinct_cohort(spark, sf001, "cohort_score").select("user_id", "cohort_recharge_date", "country"),
        ["user_id", "cohort_recharge_date"])
    groups = out.groupBy("country").agg(F.sum("future_recharged").alias("y"), F.sum("p").alias("p"),
                                        F.sum(F.col("p") * (1 - F.col("p"))).alias("v")).collect()
    total = out.agg(F.sum("future_recharged").alias("y"), F.sum("p").alias("p"),
                    F.sum(F.col("p") * (1 - F.col("p"))).alias("v")).first()
    # Independent draws: a group of one or two rows can miss any sigma bound, so
    # the bound is checked where the group's variance supports it, and overall.
    for g in [*[g for g in groups if g.v >= 1.0], total]:
        assert abs(g.y - g.p) <= 4 * math.sqrt(g.v) + 1e-9
    again = {(r.user_id, r.cohort_recharge_date): r.future_recharged
             for r in jobs.generate_labels(spark, sf001).collect()}
    assert again == {(r.user_id, r.cohort_recharge_date): r.future_recharged for r in out.collect()}
