"""Tests for the database target, using embedded Derby."""

import re
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from eventdock.operators.quality import label
from eventdock.plans.feed import ACCEPT_EVENTS_SQL
from eventdock.sources.scratch_database import scratch_table
from eventdock.sources.target import Batch, BatchStats
from tests.compare import collect_records
from tests.rows import at, make_stored_event, make_df


@pytest.fixture
def table(spark, tmp_path):
    with scratch_table(spark, str(tmp_path)) as table:
        table.create()
        yield table


def store(table, batch_id, *rows):
    return table.store(
        make_df(table.spark, "stored_events", list(rows)), Batch("w", batch_id)
    )


def test_store_skips_existing_ids_and_returns_same_stats_on_retry(table):
    first_batch = [
        make_stored_event("a"),
        make_stored_event("a ", event_time=at(microseconds=-1)),
    ]
    second_batch = [
        make_stored_event("a", user_id=2, ingest_time=at(2)),
        make_stored_event("A", ingest_time=at(2)),
    ]
    assert store(table, 0, *first_batch) == BatchStats(2, 60.5)
    assert (
        store(table, 1, *second_batch)
        == store(table, 1, *second_batch)
        == BatchStats(1, 120.0)
    )
    assert store(table, 2) == BatchStats(0, None)
    assert collect_records(table.read()) == [second_batch[1], *first_batch]


@pytest.mark.parametrize(
    "change", ["\"event_id\" = 'a'", "\"event_type\" = 'refund'", '"category" = NULL']
)
def test_constraints_persist_after_repeated_create_and_truncate(table, change):
    store(table, 0, make_stored_event("old"))
    table.create()
    assert table.read().count() == 1
    table.truncate()
    assert table.read().count() == 0
    store(table, 1, make_stored_event("a"), make_stored_event("b"))
    with pytest.raises(
        Py4JJavaError, match="ConstraintViolation"
    ), table.transaction() as database:
        database.execute(f"UPDATE {table.name} SET {change}")


def test_constraint_violation_rolls_back_batch_and_leaves_no_staging_table(table):
    with pytest.raises(Py4JJavaError, match="ConstraintViolation"):
        store(
            table,
            0,
            *(make_stored_event(f"e{n}") for n in range(20)),
            make_stored_event("z", event_type="refund"),
        )
    assert table.read().count() == 0
    with table.transaction() as database:
        n_tables = database.first_row(
            "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
        )
    assert n_tables == ["1"]
