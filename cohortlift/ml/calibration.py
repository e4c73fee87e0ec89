"""True chances from scores: scores rank well, but class weights distort them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_chances(labelled: DataFrame, score_col: str, label_col: str) -> IsotonicRegressionModel:
    """The non-decreasing function of the score with the least squared error against the labels.

    Rows are counted per distinct score first, so a score that many rows share is one point.
    ``transform`` adds the column ``chance``: between points it is interpolated, beyond them constant.
    """
    points = labelled.groupBy(score_col).agg(F.avg(F.col(label_col).cast("double")).alias("__rate"),
                                             F.count(F.lit(1)).cast("double").alias("__rows"))
    return IsotonicRegression(featuresCol=score_col, labelCol="__rate", weightCol="__rows",
                              predictionCol="chance").fit(points)
