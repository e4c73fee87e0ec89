"""Approximate aggregates for dashboards and very large cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.scalar import nan_to_null


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, out_col: str = "users",
                       log_entries: int = 14) -> DataFrame:
    """Approximate distinct ``value_col`` per ``group_col`` with a theta sketch.

    A sketch keeps up to ``2 ** log_entries`` hashes, so groups with fewer values
    are exact and larger ones are off by about one percent.  Partial sketches merge
    before the shuffle, and the rows are read once.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(value_col, log_entries))
    return df.groupBy(group_col).agg(F.coalesce(sketch, F.lit(0)).cast("long").alias(out_col))


def approx_median_fill(df: DataFrame, numeric: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median of each numeric column (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per column and merges partial
    sketches, so no column's values are gathered in one place.
    """
    if not numeric:
        return df.sparkSession.createDataFrame([], "feature string, fill_value double")
    row = df.agg(*[F.percentile_approx(nan_to_null(F.col(c).cast("double")), 0.5, accuracy).alias(c)
                   for c in numeric])
    return row.unpivot([], list(numeric), "feature", "fill_value")


def approx_score_cutoffs(df: DataFrame, score_col: str = "propensity_score", buckets: int = 10,
                         accuracy: int = 10000) -> DataFrame:
    """Score cut-offs between deciles without a sort: cut-off k is the score at
    descending rank about ``k * n / buckets`` (ascending quantile ``1 - k/buckets``)."""
    qs = [1.0 - k / buckets for k in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(score_col), qs, accuracy).alias("q"))
    return row.select(F.posexplode("q").alias("i", "cutoff_score")).select(
        (F.col("i") + 1).cast("int").alias("score_decile"), "cutoff_score")
