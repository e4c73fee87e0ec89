"""Synthetic repeat-recharge labels from a fixed logistic model.

Used to give a real cohort a known signal, so that a model's quality can be
checked against the truth.  Draws are hashes of (seed, key), so labels do not
change with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.scalar import unit_uniform

# Logistic model of the synthetic label: intercept and per-feature coefficients.
INTERCEPT = -2.4
COEFFICIENTS = {
    "recharge_amount_on_day": 0.004,
    "recharge_count_on_day": 0.28,
    "sessions_last_7d": 0.08,
    "notifications_clicked_last_7d": 0.10,
    "consultations_last_7d": 0.16,
    "has_push_enabled": 0.10,
    "has_done_promo_recharge": -0.18,
    "has_used_coupon_on_day": -0.12,
}
# Category terms: (column, values that add the term, coefficient).
CATEGORY_TERMS = [
    ("acquisition_source", ("CRM", "Referral"), 0.25),
    ("device_type", ("iOS",), 0.15),
]


def label_logit(intercept: float = INTERCEPT):
    """The model's logit; NULL features count as 0."""
    logit = F.lit(intercept)
    for col, coef in COEFFICIENTS.items():
        logit = logit + F.lit(coef) * F.coalesce(F.nanvl(F.col(col).cast("double"), F.lit(0.0)), F.lit(0.0))
    for col, values, coef in CATEGORY_TERMS:
        logit = logit + F.when(F.col(col).isin(*values), F.lit(coef)).otherwise(F.lit(0.0))
    return logit


def generate_labels(df: DataFrame, seed: int = 42, keys: Sequence[str] = ("user_id", "cohort_recharge_date"),
                    label_col: str = "future_recharged") -> DataFrame:
    """Add ``p`` = sigmoid(logit) and a Bernoulli(p) label drawn per row."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-label_logit()))
    u = unit_uniform(seed, *keys)
    return df.withColumn("p", p).withColumn(label_col, (u < F.col("p")).cast("long"))
