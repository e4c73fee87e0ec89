"""Plan checks: jobs stay in the JVM and never rank through a one-task window."""

import re

import pytest

from cohortlift import jobs
from cohortlift.operators.ranking import score_rank

JOBS = ["cohort_recharge_features", "cohort_engagement_features", "session_summary", "daily_recharge_totals",
        "top_categories", "impute_median_fill", "stratified_split", "label_rate_by_segment"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_ranking_has_no_global_row_number(spark, sf001):
    scored = spark.range(100).selectExpr("id user_id", "date'2026-01-05' cohort_recharge_date", "id / 100D propensity_score")
    plan = executed_plan(score_rank(scored))
    assert "row_number()" not in plan
    assert "BroadcastHashJoin" in plan


def test_split_moves_no_rows(spark, sf001):
    plan = executed_plan(jobs.stratified_split(spark, sf001))
    assert "row_number()" not in plan and "Join" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", JOBS + ["cohort_consultation_features", "cohort_profile_features",
                                         "offer_usage_daily", "cohort_retention_curve", "feature_drift",
                                         "cohort_column_quality", "one_hot_encode"])
def test_no_cross_products(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
