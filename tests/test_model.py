"""Quality and persistence laws of the propensity model, fitted once on sf0.01."""

import pytest
from pyspark.sql import functions as F

from cohortlift import jobs
from cohortlift.ml.model import CohortModel, dealt_for_fit, fit_partitions, split_counts
from cohortlift.plans import training as tr
from cohortlift.session import new_work_path
from cohortlift.sources.tables import read_table


@pytest.fixture(scope="module")
def run(spark, sf001):
    return tr.training_run_for(spark, sf001)


def test_held_out_auc_and_counts(spark, sf001, run):
    m = jobs.model_metrics(spark, sf001).first()
    assert m.auc_roc >= 0.6
    assert m.true_positives + m.false_positives + m.true_negatives + m.false_negatives == m.test_rows
    assert m.train_rows + m.test_rows == read_table(spark, sf001, "cohort_train").distinct().count()


def test_scores_rank_known_signal(spark, sf001, run):
    scored = jobs.predict_scores(spark, sf001).join(
        tr.distinct_clean(read_table(spark, sf001, "cohort_score")), ["user_id", "cohort_recharge_date"])
    assert scored.where("propensity_score is null or propensity_score < 0 or propensity_score > 1").count() == 0
    mean = lambda cond: scored.where(cond).agg(F.avg("propensity_score")).first()[0]
    assert mean("recharge_count_on_day = 4") > mean("recharge_count_on_day = 1")
    assert mean("consultations_last_7d >= 3") > mean("consultations_last_7d = 0")


def test_importance_counts_every_split(spark, sf001, run):
    imp = jobs.feature_importance(spark, sf001).collect()
    classifier = run.model.classifier
    internal = sum((t.numNodes - 1) // 2 for t in classifier.trees)
    assert sum(r.importance for r in imp) == internal == sum(split_counts(run.model).values())
    assert abs(sum(r.importance_pct for r in imp) - 100) < 0.01
    assert "recharge_amount_on_day" in [r.feature for r in imp[:10]]


def test_reloaded_model_scores_identically(spark, sf001, run):
    out = jobs.save_and_load_model(spark, sf001)
    assert out.where("score_before <> score_after").count() == 0
    assert out.count() == read_table(spark, sf001, "cohort_score").distinct().count()


def test_missing_feature_is_an_error(spark, sf001, run):
    path = new_work_path(spark, "model")
    run.model.save(path)
    rows = read_table(spark, sf001, "cohort_score").drop("country")
    with pytest.raises(ValueError, match="country"):
        CohortModel.load(spark, path).score(rows)


def test_scoring_without_keys_returns_score_and_decile(spark, sf001, run):
    path = new_work_path(spark, "model_nokeys")
    run.model.save(path)
    rows = read_table(spark, sf001, "cohort_score").drop("user_id", "cohort_recharge_date")
    out = tr.score_cohort(spark, path, rows)
    assert out.columns == ["propensity_score", "score_decile"]


def test_trees_are_fitted_on_few_even_partitions(spark):
    assert [fit_partitions(n, 8) for n in (0, 5_000, 30_000, 1_000_000, 9_000_000)] == [1, 1, 3, 8, 24]
    rows = spark.range(30_000).selectExpr("id", "id % 7 AS `a.b`").repartition(200)
    dealt = dealt_for_fit(rows)
    parts = dealt.rdd.glom().map(len).collect()
    assert len(parts) == 3 and min(parts) > 9_000
    assert dealt.exceptAll(rows).isEmpty() and dealt.count() == 30_000
    # however the rows come, the trees see them in one order
    assert dealt.collect() == dealt_for_fit(rows.repartition(5)).collect()
