"""Who responds to discounts: returning users with and without an offer, compared among
users who would be equally likely to return without one.

Offers mostly go to users who are active anyway, so plain return rates overstate them.
Here every user first gets a base score, the chance of returning had there been no offer,
and rates are compared within deciles of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.columns import DEFAULT_COLUMNS, CohortColumns, resolve_roles
from cohortlift.ml.model import ModelSettings, fit_model
from cohortlift.operators.quality import require_valid, validate_cohort
from cohortlift.operators.ranking import score_deciles
from cohortlift.plans.selection import stratified_folds
from cohortlift.plans.training import SCORE, distinct_clean

#: Offer type and the 0/1 column that says whether a user had one.
OFFERS = {"coupon": "has_used_coupon_on_day", "promo": "has_done_promo_recharge"}


def base_scores(labelled: DataFrame, offers: dict[str, str], n_folds: int = 3, cols: CohortColumns = DEFAULT_COLUMNS,
                settings: ModelSettings = ModelSettings(), seed: int = 42) -> DataFrame:
    """Every distinct row with its chance of a positive label if it had no offer, by a model that
    learned from the other folds only (fill values included)."""
    rows = distinct_clean(labelled)
    roles = resolve_roles(rows.schema, cols)
    folds = stratified_folds(rows, n_folds, cols.label, cols.keys, seed).persist()

    def score(fold: int) -> DataFrame:
        model = fit_model(folds.where(F.col("fold") != fold).drop("fold"), roles, cols, settings)
        own = {name: F.col(name) for name in offers.values()}
        held_out = folds.where(F.col("fold") == fold).withColumn("__own", F.struct(*own.values()))
        scored = model.score(held_out.withColumns({name: F.lit(0).cast("long") for name in own}), SCORE)
        return scored.withColumns({name: F.col(f"__own.{name}") for name in own}).drop("__own", "fold")

    with ThreadPoolExecutor(n_folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, range(n_folds)))


def response_by_decile(scored: DataFrame, offers: dict[str, str], label_col: str) -> DataFrame:
    """Per offer type and decile: users whose column is 1 and 0 (others are in neither), the share of
    each with a positive label, and the difference.  A share of no users is null."""
    offer = F.inline(F.array(*[F.struct(F.lit(kind).alias("offer_type"), F.col(c).alias("had")) for kind, c in offers.items()]))
    label = F.col(label_col).cast("double")
    found = scored.select("score_decile", label_col, offer).groupBy("offer_type", "score_decile").agg(
        F.count_if(F.col("had") == 1).alias("offer_users"), F.count_if(F.col("had") == 0).alias("other_users"),
        F.avg(F.when(F.col("had") == 1, label)).alias("offer_rate"), F.avg(F.when(F.col("had") == 0, label)).alias("other_rate"))
    return found.withColumn("effect", F.col("offer_rate") - F.col("other_rate"))


def offer_response(labelled: DataFrame, offers: dict[str, str] | None = None, n_folds: int = 3,
                   cols: CohortColumns = DEFAULT_COLUMNS, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Return rates with and without each offer, per decile of the base score (1 = likeliest to return)."""
    offers = offers or OFFERS
    require_valid(validate_cohort(labelled, cols))
    scored = base_scores(labelled, offers, n_folds, cols, settings)
    ranked = score_deciles(scored.select(*cols.keys, cols.label, *offers.values(), SCORE), SCORE, cols.keys)
    return response_by_decile(ranked, offers, cols.label)
