"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re

import pytest

from eventdock.cli import jobs
from eventdock.session import overridden
from tests.compare import get_physical_plan

REPORT_MODULES = (
    "deliveries",
    "feed_quality",
    "lateness",
    "loader_health",
    "audits",
    "sales",
)


@pytest.fixture(autouse=True)
def whole_plans(spark, monkeypatch):
    """Disable checkpointing, which truncates lineage and hides upstream steps from the plan."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "name",
    [name for name, job in jobs().items() if job.__module__.endswith(REPORT_MODULES)],
)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, sample_dir, name):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(jobs()[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "audit_event_table",
            {"event_time", "event_type", "total_amount", "ingest_time"},
        ),
        ("throughput_per_minute", {"ingest_time"}),
        ("missing_landing_files", {"file_name", "landed_at"}),
        ("weekly_retention", {"event_time", "event_type", "user_id"}),
        (
            "user_visits",
            {"event_time", "event_type", "user_id", "product_id", "total_amount"},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    assert (
        get_scanned_columns(get_physical_plan(jobs()[name](spark, sample_dir)))
        == columns
    )


def test_accept_events_parses_each_field_once_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(jobs()["accept_events"](spark, sample_dir))
    assert plan.count("regexp_replace(raw_price") == 1
    assert plan.count("hashpartitioning") == 1
    assert "partial_min" in plan
