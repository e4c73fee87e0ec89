"""Explained scores, forecasts and model choice against direct computations."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlift import jobs
from cohortlift.columns import resolve_roles
from cohortlift.ml.calibration import fit_chances
from cohortlift.ml.explain import explain_scores
from cohortlift.ml.model import ModelSettings, fit_model
from cohortlift.plans import training as tr
from cohortlift.session import new_work_path
from cohortlift.sources.tables import read_table

FEW = ModelSettings(num_trees=6, learning_rate=0.3, max_depth=3)
KEYS = ["user_id", "cohort_recharge_date"]


def test_contributions_equal_the_sum_over_all_subsets(spark, sf001):
    names = ["recharge_amount_on_day", "days_since_signup", "country", "city_tier", "has_push_enabled"]
    rows = tr.distinct_clean(read_table(spark, sf001, "cohort_train")).select(*KEYS, *names, "future_recharged")
    model = fit_model(rows, resolve_roles(rows.schema), settings=FEW)
    some = rows.orderBy(F.xxhash64(*KEYS)).limit(12)
    path = new_work_path(spark, "trees")
    model.classifier.save(path)
    nodes = {(r["treeID"], r["id"]): r for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()}

    def expected(tree, at, slots, known):
        node = nodes[tree, at]
        if node["leftChild"] < 0:
            return node["prediction"]
        slot, values, categories = node["split"]
        sides = [nodes[tree, node[c]]["rawCount"] / node["rawCount"] for c in ("leftChild", "rightChild")]
        if model.sources[slot] in known:
            left = slots[slot] <= values[0] if categories < 0 else slots[slot] in values
            sides = [float(left), float(not left)]
        return sum(s and s * expected(tree, node[c], slots, known) for s, c in zip(sides, ("leftChild", "rightChild")))

    def value(slots, known):
        return 2 * sum(w * expected(t, 0, slots, known) for t, w in enumerate(model.classifier.treeWeights))

    found = {(r.user_id, r.cohort_recharge_date, r.feature): r for r in explain_scores(model, some, KEYS, [*names, "unused"]).collect()}
    assert len(found) == 12 * 6
    for r in model.pipeline.transform(some).collect():
        slots = r["__features"].toArray()
        total = 0.0
        for f in names:
            others = [x for x in names if x != f]
            wanted = sum(math.factorial(k) * math.factorial(4 - k) / 120 * (value(slots, {*s, f}) - value(slots, set(s)))
                         for k in range(5) for s in combinations(others, k))
            one = found[r.user_id, r.cohort_recharge_date, f]
            assert one.contribution == pytest.approx(wanted, abs=1e-9)
            total += one.contribution
        assert found[r.user_id, r.cohort_recharge_date, "unused"].contribution == 0
        assert one.base_value + total == pytest.approx(math.log(one.propensity_score / (1 - one.propensity_score)), abs=1e-6)
        assert one.base_value == pytest.approx(value(slots, set()))


def test_explanations_cover_all_rows_and_features(spark, sf001):
    found = jobs.explain_scores(spark, sf001, FEW)
    sums = found.groupBy(*KEYS, "propensity_score", "base_value").agg(F.sum("contribution").alias("s"), F.count("*").alias("n"))
    logit = F.log(F.col("propensity_score") / (1 - F.col("propensity_score")))
    assert sums.where((F.col("n") != 21) | (F.abs(F.col("base_value") + F.col("s") - logit) > 1e-6)).count() == 0
    assert sums.count() == read_table(spark, sf001, "cohort_score").distinct().count()


def pooled(points):
    """Least squares under a non-decreasing order: neighbours out of order share their mean."""
    blocks = []
    for _, y in sorted(points):
        blocks.append([y, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            y, n = blocks.pop()
            blocks[-1][0] += y
            blocks[-1][1] += n
    return [y / n for y, n in blocks for _ in range(n)]


def test_chances_are_the_best_non_decreasing_fit(spark):
    rng = np.random.default_rng(4)
    points = [(float(s), int(rng.random() < s)) for s in rng.random(300)]
    model = fit_chances(spark.createDataFrame(points, "score double, label int"), "score", "label")
    more = [(0.0, 0), (1.0, 0)]
    found = [r.chance for r in model.transform(spark.createDataFrame(points + more, "score double, label int")).orderBy("score").collect()]
    wanted = pooled(points)
    assert found == pytest.approx([wanted[0], *wanted, wanted[-1]])


def test_forecast_totals_and_order(spark, sf001):
    found = jobs.forecast_campaign_volume(spark, sf001, FEW).collect()
    test = sorted((r for r in found if r.dataset == "test"), key=lambda r: r.score_decile)
    assert {(r.dataset, r.score_decile) for r in found} == {(d, i) for d in ("test", "predict") for i in range(1, 11)}
    assert sum(r.expected_rechargers for r in test) == pytest.approx(sum(r.future_rechargers for r in test))
    assert test[-1].cumulative_expected == pytest.approx(sum(r.expected_rechargers for r in test))
    for name in ("test", "predict"):
        rates = [r.expected_rechargers / r.users for r in sorted(found, key=lambda r: r.score_decile) if r.dataset == name]
        assert all(a >= b - 1e-12 for a, b in zip(rates, rates[1:]))
    assert all(r.future_rechargers is None for r in found if r.dataset == "predict")


def test_the_chosen_model_is_saved_for_scoring(spark, sf001):
    path = new_work_path(spark, "chosen")
    found = jobs.select_model(spark, sf001, path, FEW).collect()
    assert [r.model for r in found] == ["boosted", "boosted_fast", "forest", "logistic"]
    assert all(0.6 <= r.mean_auc >= r.min_auc for r in found)
    best = max(found, key=lambda r: r.mean_auc)
    assert [r.model for r in found if r.chosen] == [best.model] == [r.model for r in found if r.test_auc is not None]
    scored = tr.score_cohort(spark, path, read_table(spark, sf001, "cohort_score"))
    assert scored.where("propensity_score between 0 and 1").count() == read_table(spark, sf001, "cohort_score").distinct().count()
