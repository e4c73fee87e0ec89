"""Every job with a DuckDB statement in ``cohortlift/sql`` returns the same rows."""

import pytest

from cohortlift import jobs
from cohortlift.sql import library_sql
from tests.oracle import differences

JOB_FOR = {
    "read_cohort": jobs.read_cohort_export,
    "impute_median": jobs.impute_median_fill,
    "impute_mode": jobs.impute_mode_fill,
}

SLOW = {"build_labelled_cohort", "ingest_app_events_stream", "stream_user_event_counts",
        "stream_hourly_recharge_totals", "stream_daily_cohort_members"}


def job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(library_sql()))
def test_job_matches_sql_on_sf001(spark, sf001, name):
    assert differences(job(name)(spark, sf001), sf001, library_sql()[name]) == []


@pytest.mark.parametrize("name", sorted(n for n in library_sql() if n not in SLOW))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no odd-row tables next to the scale folders")
    assert differences(job(name)(spark, str(odd)), str(odd), library_sql()[name]) == []
