"""Past days are scored with what was known by then."""

import datetime as dt

from cohortlift import jobs
from cohortlift.ml.model import ModelSettings
from cohortlift.plans import backtest
from cohortlift.plans.training import SCORE

FEW = ModelSettings(num_trees=8, learning_rate=0.3, max_depth=3)
DAY = dt.date(2026, 1, 13)


def test_training_days_end_before_the_scored_day():
    assert backtest.training_days(dt.date(2026, 1, 22)) == (dt.date(2026, 1, 1), dt.date(2026, 1, 14))


def test_days_without_a_closed_window_are_left_out(spark, sf0001):
    assert jobs.backtest_cohort_days(spark, sf0001, (dt.date(2026, 1, 30),), FEW).collect() == []
