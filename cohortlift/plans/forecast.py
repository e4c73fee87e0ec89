"""Expected top-ups per score decile, to plan the volume of campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.ml.calibration import fit_chances
from cohortlift.operators.ranking import add_rank_and_decile
from cohortlift.plans.training import SCORE, TrainingRun


def forecast_campaign_volume(run: TrainingRun, to_score: DataFrame) -> DataFrame:
    """Per dataset ('test' is the held-out split, 'predict' is ``to_score``) and score decile: users,
    mean score, users expected to top up again, their running sum from the best decile down, and
    those who did (NULL for 'predict').

    Scores become chances by a function fitted on the held-out split, so in 'test' the expected
    and the real total are the same.
    """
    keys, label = run.cols.keys, run.cols.label
    test = run.model.score(run.test).select(*keys, SCORE, F.col(label).cast("long").alias("label")).persist()
    predicted = run.model.score(to_score).select(*keys, SCORE, F.lit(None).cast("long").alias("label"))
    both = test.withColumn("dataset", F.lit("test")).unionByName(predicted.withColumn("dataset", F.lit("predict")))
    ranked = add_rank_and_decile(both, SCORE, keys, partition_by=["dataset"])
    # only the test split has labels to learn from
    chances = fit_chances(test, SCORE, "label") if test.limit(1).count() else None
    known = chances.transform(ranked) if chances else ranked.withColumn("chance", F.lit(None).cast("double"))
    deciles = known.groupBy("dataset", "score_decile").agg(
        F.count(F.lit(1)).alias("users"), F.avg(SCORE).alias("avg_score"),
        F.sum("chance").alias("expected_rechargers"), F.sum("label").alias("future_rechargers"))
    down = Window.partitionBy("dataset").orderBy("score_decile").rowsBetween(Window.unboundedPreceding, 0)
    return deciles.select("dataset", "score_decile", "users", "avg_score", "expected_rechargers",
                          F.sum("expected_rechargers").over(down).alias("cumulative_expected"), "future_rechargers")
