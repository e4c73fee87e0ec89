"""Replay the weekly scoring on past days and compare it with what users did."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.columns import DEFAULT_COLUMNS
from cohortlift.ml.model import ModelSettings
from cohortlift.operators.metrics import roc_auc
from cohortlift.operators.quality import accepted_rows, validate_cohort
from cohortlift.operators.ranking import rank_rows, top_slice_size
from cohortlift.plans.training import SCORE, distinct_clean, prepare_training

RESULT = ("cohort_recharge_date date, labelled_rows long, users long, future_rechargers long, recharge_rate double, "
          "auc_roc double, top_recharge_rate double")


def training_days(day: dt.date, label_days: int = 7, weeks: int = 2) -> tuple[dt.date, dt.date]:
    """The latest ``weeks`` of cohort days whose label windows end before ``day``."""
    last = day - dt.timedelta(days=label_days + 1)
    return last - dt.timedelta(days=7 * weeks - 1), last


def replay_day(cohort: DataFrame, day: dt.date, label_days: int, settings: ModelSettings) -> tuple | None:
    """Train on the labels known before ``day``, score its users and compare; None without users.

    ``cohort`` has labelled cohort rows of all days that are needed.
    """
    on, label, keys = F.col(DEFAULT_COLUMNS.cohort_date), DEFAULT_COLUMNS.label, DEFAULT_COLUMNS.keys
    first, last = training_days(day, label_days)
    known = cohort.where((on >= F.lit(first)) & (on <= F.lit(last)))
    accepted = accepted_rows(known, validate_cohort(known)).checkpoint()
    users = cohort.where(on == F.lit(day))
    sizes = accepted.count()
    if not users.limit(1).count() or not sizes:
        return None
    run = prepare_training(accepted, settings=settings, validate=False)
    features = distinct_clean(users.drop(label))  # scores never see the day's own labels
    scored = run.model.score(features).select(*keys, SCORE).join(users.select(*keys, label), keys).checkpoint()
    run.split.unpersist()
    n, ones = scored.agg(F.count(F.lit(1)), F.sum(label)).first()
    ranked = rank_rows(scored, [F.col(SCORE).desc(), *[F.col(k).asc() for k in keys]])
    top = ranked.where(F.col("score_rank") <= top_slice_size(F.lit(n), 10)).agg(F.avg(label)).first()[0]
    auc = roc_auc(scored, SCORE, label).first()["auc_roc"]
    return day, sizes, n, int(ones), ones / n, auc, float(top)


def backtest_cohort_days(cohort: DataFrame, days: list[dt.date], label_days: int = 7,
                         settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Per past day: rows trained from, users scored, how many topped up again within ``label_days``
    and their share, the exact AUC of the scores, and the share among the best tenth.

    Each day gets a model of its own, trained as the weekly job would have done then.  Days without
    users, or without labels known by then, are left out.  The days are replayed side by side,
    because a single fit leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(max(1, min(len(days), 4))) as pool:
        rows = list(pool.map(lambda day: replay_day(cohort, day, label_days, settings), sorted(days)))
    return cohort.sparkSession.createDataFrame([r for r in rows if r], RESULT)
