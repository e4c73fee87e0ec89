"""Cohort files with column names of their own, and returns with and without an offer."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlift.columns import CohortColumns
from cohortlift.ml.model import ModelSettings
from cohortlift.plans import offers
from cohortlift.plans.training import SCORE, train_on_files
from cohortlift.session import new_work_path
from cohortlift.sources.tables import read_table

FEW = ModelSettings(num_trees=3, learning_rate=0.3, max_depth=3)
COLUMNS = CohortColumns("member", "day", "came_back")


def test_files_need_only_their_id_date_and_label_named(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        spend = rng.randrange(2000)
        rows.append(f"{rng.choice(['Tier 1', 'Tier 2', ''])},{spend},{int(rng.random() < spend / 2000)},{i},{str(i % 3 > 0).lower()},2026-01-0{1 + i % 7}")
    (tmp_path / "train.csv").write_text("\n".join(["tier,spend,came_back,member,paid_before,day", *rows]))
    fresh = [("2026-02-01", "true", i, 100 * i, "Tier 1", "x") for i in range(20)]
    orders = {"a": [0, 1, 2, 3, 4], "b": [5, 4, 3, 2, 1, 0], "lacking": [0, 1, 2, 4]}
    names = ["day", "paid_before", "member", "spend", "tier", "extra"]
    for name, order in orders.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(",".join(str(row[i]) for i in order) for row in [names, *fresh]))
    root = new_work_path(spark, "own_columns")
    found = {name: train_on_files(spark, str(tmp_path / "train.csv"), str(tmp_path / f"{name}.csv"), f"{root}/{name}", COLUMNS, settings=FEW)
             for name in ("a", "b")}
    assert found["a"].columns == ["member", "day", "propensity_score", "score_decile"]
    scores = {name: {r.member: r.propensity_score for r in table.collect()} for name, table in found.items()}
    assert scores["a"] == scores["b"] and len(scores["a"]) == 20
    importance = spark.read.parquet(f"{root}/a/reports/Feature_Importance")
    slots = {r.feature for r in importance.collect()}
    assert {"spend", "paid_before"} < slots and all("tier" in x for x in slots - {"spend", "paid_before"})
    ranked = spark.read.option("header", True).csv(f"{root}/a/all_predicted_users")
    assert ranked.columns == found["a"].columns and ranked.count() == 20
    with pytest.raises(ValueError, match="spend"):
        train_on_files(spark, str(tmp_path / "train.csv"), str(tmp_path / "lacking.csv"), f"{root}/lacking", COLUMNS, settings=FEW)


def test_rates_with_and_without_an_offer(spark):
    rows = [(1, 1, 1, 0), (1, 0, 1, None), (1, 1, 0, 0), (1, 1, 2, 0), (2, 0, 0, 1)]
    table = spark.createDataFrame(rows, "score_decile int, label long, coupon long, promo long")
    found = {(r.offer_type, r.score_decile): tuple(r)[2:] for r in offers.response_by_decile(table, {"c": "coupon", "p": "promo"}, "label").collect()}
    assert found == {("c", 1): (2, 1, 0.5, 1.0, -0.5), ("c", 2): (0, 1, None, 0.0, None),
                     ("p", 1): (0, 3, None, 1.0, None), ("p", 2): (1, 0, 0.0, None, None)}


def test_base_scores_leave_out_the_offer_and_keep_every_row(spark, sf001):
    labelled = read_table(spark, sf001, "cohort_train")
    scored = offers.base_scores(labelled, offers.OFFERS, settings=FEW).persist()
    rows = labelled.distinct()
    counts = [F.count("*"), *[F.sum(c) for c in offers.OFFERS.values()], F.sum("future_recharged")]
    assert scored.agg(*counts).first() == rows.agg(*counts).first()
    assert scored.where(F.col(SCORE).isNull()).count() == 0
    result = offers.offer_response(labelled, settings=FEW).collect()
    for kind, column in offers.OFFERS.items():
        of_kind = {r.score_decile: r for r in result if r.offer_type == kind}
        assert sum(r.offer_users for r in of_kind.values()) == rows.where(F.col(column) == 1).count()
        assert sum(r.other_users for r in of_kind.values()) == rows.where(F.col(column) == 0).count()
        assert of_kind[1].other_rate > of_kind[10].other_rate
