"""Feature drift between the training cohort and a cohort to be scored.

For every feature the rows of both cohorts are put into the same buckets:
numeric values into the training deciles (cut points from a bounded quantile
sketch; NULL/NaN in a 'missing' bucket), categorical values into the training
top list ('unknown' for NULL or '', 'Other' outside the list).  The population
stability index is ``sum over buckets of (q - p) * ln(q / p)`` with p, q the
training and scoring shares, each floored at ``eps``.  Everything is one long
``(feature, side, bucket)`` aggregation; only the cut points (at most nine per
feature) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.scalar import nan_to_null
from cohortlift.operators.categories import collapse_long, to_long, top_values

DECILES = [k / 10 for k in range(1, 10)]


def numeric_cut_points(train: DataFrame, numeric: Sequence[str], accuracy: int = 10000) -> dict[str, list[float]]:
    """Distinct training decile cut points per numeric feature, ascending."""
    if not numeric:
        return {}
    row = train.agg(*[F.percentile_approx(nan_to_null(F.col(f).cast("double")), DECILES, accuracy).alias(f)
                      for f in numeric]).first()
    return {f: sorted(set(row[f] or [])) for f in numeric}


def _numeric_long(df: DataFrame, numeric: Sequence[str], side: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value"))
                      for f in numeric])
    return df.select(F.lit(side).alias("side"), F.inline(pairs))


def _missing_shares(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], out_col: str) -> DataFrame:
    """Share of rows without a value, per feature, before categories are collapsed."""
    absent = {f: nan_to_null(F.col(f).cast("double")).isNull() for f in numeric}
    absent |= {f: F.coalesce(F.col(f).cast("string"), F.lit("")) == "" for f in categorical}
    row = df.agg(*[F.coalesce(F.avg(x.cast("double")), F.lit(0.0)).alias(f) for f, x in absent.items()])
    return row.unpivot([], list(absent), "feature", out_col)


def feature_drift(train: DataFrame, to_score: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                  max_categories: int = 8, eps: float = 1e-4) -> DataFrame:
    """One row per feature: ``feature, feature_type, buckets, psi``, the missing
    share in each cohort and, for numeric features, each cohort's mean."""
    spark = train.sparkSession
    parts = []
    stats = []
    if numeric:
        cuts = numeric_cut_points(train, numeric)
        cut_df = F.broadcast(spark.createDataFrame(list(cuts.items()), "feature string, cuts array<double>"))
        values = _numeric_long(train, numeric, "train").unionByName(_numeric_long(to_score, numeric, "predict"))
        binned = values.join(cut_df, "feature").withColumn(
            "bucket", F.when(F.col("value").isNull(), F.lit("missing")).otherwise(
                F.concat(F.lit("bin_"), F.size(F.filter("cuts", lambda c: c < F.col("value"))).cast("string"))))
        parts.append(binned.select("feature", "side", "bucket"))
        stats.append(values.groupBy("feature").agg(
            F.avg(F.when(F.col("side") == "train", F.col("value"))).alias("train_mean"),
            F.avg(F.when(F.col("side") == "predict", F.col("value"))).alias("predict_mean")))
    if categorical:
        train_long = to_long(train, categorical, keep=[F.lit("train").alias("side")])
        score_long = to_long(to_score, categorical, keep=[F.lit("predict").alias("side")])
        top = top_values(train_long, max_categories)
        collapsed = collapse_long(train_long.unionByName(score_long), top)
        parts.append(collapsed.select("feature", "side", F.col("value").alias("bucket")))
    if not parts:
        return spark.createDataFrame([], "feature string, feature_type string, buckets long, psi double, "
                                         "train_missing_share double, predict_missing_share double, "
                                         "train_mean double, predict_mean double")
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    counts = cells.groupBy("feature", "bucket").agg(
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "predict").alias("n_predict"))
    totals = counts.groupBy("feature").agg(F.sum("n_train").alias("t_train"),
                                           F.sum("n_predict").alias("t_predict"))
    shares = counts.join(totals, "feature").select(
        "feature", "bucket",
        F.greatest(F.col("n_train") / F.greatest(F.col("t_train"), F.lit(1)), F.lit(eps)).alias("p"),
        F.greatest(F.col("n_predict") / F.greatest(F.col("t_predict"), F.lit(1)), F.lit(eps)).alias("q"))
    out = shares.groupBy("feature").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))
    for side, name in ((train, "train_missing_share"), (to_score, "predict_missing_share")):
        out = out.join(_missing_shares(side, numeric, categorical, name), "feature")
    for s in stats:
        out = out.join(s, "feature", "left")
    if not stats:
        out = out.withColumn("train_mean", F.lit(None).cast("double")) \
                 .withColumn("predict_mean", F.lit(None).cast("double"))
    kind = F.when(F.col("feature").isin(*numeric), F.lit("numeric")).otherwise(F.lit("categorical")) \
        if numeric else F.lit("categorical")
    order = F.array_position(F.array(*[F.lit(f) for f in [*numeric, *categorical]]), F.col("feature"))
    return out.select("feature", kind.alias("feature_type"), F.col("buckets").cast("long"), "psi",
                      "train_missing_share", "predict_missing_share", "train_mean", "predict_mean") \
              .orderBy(order)
