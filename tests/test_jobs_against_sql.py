"""Tests that every job with a reference SQL query returns the same results as that query."""

import inspect

import pytest

from eventdock.cli import jobs
from eventdock.plans import feed
from tests.compare import assert_results_equal, run_sql

JOBS_WITH_SQL = {
    name: (job, sql)
    for name, job in jobs().items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}

SKEW_HANDLING_JOBS = [
    "conflicting_duplicates",
    "hourly_latency",
    "linked_users",
    "product_conversion",
    "purchase_attribution",
    "stream_view_purchase_pairs",
    "user_visits",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = JOBS_WITH_SQL[name]
    assert_results_equal(job(spark, data_dir), run_sql(sql, data_dir))


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_job_matches_reference_sql_with_hot_keys_split_and_broadcast_disabled(
    spark, crowded_dir, many_tasks, monkeypatch, name
):
    monkeypatch.setattr("eventdock.operators.skew.MAX_BROADCAST_ROWS", 0)
    job, sql = JOBS_WITH_SQL[name]
    assert_results_equal(job(spark, crowded_dir), run_sql(sql, crowded_dir))
