"""Stratified train/test split with exact class counts, and class-balancing weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.operators.ranking import rank_rows


def class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    """Rows per label value (a handful of rows reach the driver)."""
    rows = df.groupBy(label_col).count().collect()
    counts = {r[label_col]: int(r["count"]) for r in rows}
    if None in counts or any(k not in (0, 1) for k in counts):
        raise ValueError(f"label {label_col!r} must be 0 or 1, found {sorted(counts, key=str)}")
    return counts


def holdout_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ``t = ceil(test_size * n)`` shared by largest remainder.

    Class c first gets ``floor(t * n_c / n)``; the rows still missing go one each
    to the classes with the largest remainders, ties to the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(test_size * n)
    exact = {c: Fraction(t * k, n) for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    missing = t - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:missing]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label_col: str = "future_recharged",
                     keys: Sequence[str] = ("user_id", "cohort_recharge_date"),
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' or 'test' with exact per-class test counts.

    Within each class rows are ordered by a seeded hash of the key (then one of the
    whole row), and the first ``quota`` rows are the test rows.  The choice depends
    only on the seed and the rows, never on partitioning.  Only the hashes are ranked,
    by a distributed sort, to find each class's last test row; the rows themselves
    stay where they are.  Rows must be distinct: equal ones share a side.
    """
    quotas = holdout_quotas(class_counts(df, label_col), test_size)
    by_key = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    by_row = F.xxhash64(*[F.col(c) for c in df.columns])
    hashes = df.select(F.col(label_col).alias("label"), by_key.alias("key"), by_row.alias("row"))
    ranked = rank_rows(hashes, [F.col("key").asc(), F.col("row").asc()], partition_by=["label"], rank_col="rank")
    last = F.lit(False)
    for c, q in quotas.items():
        last = last | ((F.col("label") == c) & (F.col("rank") == q))
    test = F.lit(False)
    for r in ranked.where(last).collect():  # one row for each class
        test = test | ((F.col(label_col) == r["label"]) & ((by_key < r["key"]) | ((by_key == r["key"]) & (by_row <= r["row"]))))
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def balanced_weights(df: DataFrame, label_col: str = "future_recharged",
                     weight_col: str = "weight") -> DataFrame:
    """Weight each row by ``n / (2 * n_class)``; each class's weights sum to n/2."""
    counts = class_counts(df, label_col)
    n = sum(counts.values())
    w = F.lit(None).cast("double")
    for c, k in counts.items():
        w = F.when(F.col(label_col) == c, F.lit(n / (2.0 * k))).otherwise(w)
    return df.withColumn(weight_col, w)
