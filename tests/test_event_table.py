"""Tests for the Parquet event table and its maintenance jobs."""

import shutil
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from eventdock.batch.archive import ArchivedTable
from eventdock.batch.daily_totals import DailyTotals
from eventdock.batch.erasure import erase_users
from eventdock.batch.recovery import recover_quarantined_rows
from eventdock.session import overridden
from eventdock.sources import lookups
from eventdock.sources.event_table import EventTable
from eventdock.sources.folder import Folder
from eventdock.sources.parquet_table import ConcurrentModificationError
from eventdock.sources.quarantine import read_quarantine
from eventdock.sources.target import Batch, BatchStats
from eventdock.workspace import RunFolder
from tests.compare import get_physical_plan, collect_records, collect_rows
from tests.rows import at, make_stored_event, make_df


@pytest.fixture
def table(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "shop" / "events"))
    table.create()
    return table


@pytest.fixture
def events(spark):
    return lambda *rows: make_df(spark, "stored_events", list(rows))


def ids(df):
    return sorted(row["event_id"] for row in collect_records(df))


def test_read_raises_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        EventTable(spark, str(tmp_path)).read()


def test_truncate_raises_on_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="has other columns"):
        DailyTotals(spark, table.path).truncate()


def test_create_preserves_rows_and_truncate_preserves_schema(table, events):
    table.insert_new(events(make_stored_event("a")))
    table.create()
    original_df = table.read()
    assert ids(original_df) == ["a"]
    table.truncate()
    assert table.read().isEmpty()
    assert table.read().dtypes == original_df.dtypes
    assert ids(table.insert_new(events(make_stored_event("a")))) == ["a"]


def test_read_dates_prunes_partitions(table, events):
    table.insert_new(
        events(*(make_stored_event(f"e{n}", event_time=at(days=n)) for n in range(4)))
    )
    date_range_df = table.read_dates(at(days=1).date(), at(days=2).date())
    assert ids(date_range_df) == ["e1", "e2"]
    assert len(date_range_df.inputFiles()) == 2


def test_batch_retry_is_idempotent_and_returns_same_stats(spark, table, events):
    batch_df = events(
        make_stored_event("a", event_time=at(seconds=0.9)),
        make_stored_event("b", event_time=at(2)),
    )
    assert table.store(batch_df, Batch("w", 0), new_to_writer=True) == BatchStats(
        2, 0.0
    )
    reopened_table = EventTable(spark, table.path)
    assert reopened_table.store(
        batch_df, Batch("w", 0), new_to_writer=True
    ) == BatchStats(2, 0.0)
    assert ids(table.read()) == ["a", "b"]


def test_store_deduplicates_across_writers_even_with_new_to_writer(table, events):
    table.store(events(make_stored_event("a")), Batch("stream", 0), new_to_writer=True)
    table.insert_new(events(make_stored_event("b")))
    assert (
        table.store(
            events(make_stored_event("b"), make_stored_event("c")),
            Batch("stream", 1),
            True,
        ).rows
        == 1
    )
    assert table.store(
        events(make_stored_event("a")), Batch("other", 0), True
    ) == BatchStats(0, None)
    assert ids(table.read()) == ["a", "b", "c"]


def test_failed_write_leaves_table_unchanged(table, events):
    table.insert_new(events(make_stored_event("a"), make_stored_event("b")))
    failing_df = table.read().filter(
        "assert_true(event_id != 'b', 'made to fail') IS NULL"
    )
    with pytest.raises(Exception, match="made to fail"):
        table.write(failing_df, replacing=table.folders())
    assert ids(table.read()) == ["a", "b"]


def test_rewrite_preserves_concurrent_appends_and_rejects_concurrent_rewrites(
    spark, table, events
):
    table.insert_new(events(make_stored_event("a")))
    snapshot_folders = table.folders()
    EventTable(spark, table.path).insert_new(events(make_stored_event("b")))
    table.write(table.read(snapshot_folders), replacing=snapshot_folders)
    assert table.retired_folders() == snapshot_folders
    with pytest.raises(ConcurrentModificationError):
        table.write(table.read(snapshot_folders), replacing=snapshot_folders)
    assert ids(table.read()) == ["a", "b"]


def test_recovery_requarantines_invalid_rows_and_is_idempotent(spark, table, tmp_path):
    invalid_fields = {"price": None, "total_amount": None, "dq_error": "bad_event_type"}
    rejected_rows = [
        make_stored_event(
            "fixable", event_type="PURCHASE", quantity=3, **invalid_fields
        ),
        make_stored_event(
            "unlisted", event_type="View", product_id=2, **invalid_fields
        ),
    ]
    args = (
        make_df(spark, "rejected_events", rejected_rows),
        make_df(spark, "products", [make_stored_event()]),
        table,
        str(tmp_path / "quarantine"),
    )
    assert collect_rows(recover_quarantined_rows(*args).selectExpr("total_amount")) == [
        (Decimal("59.97"),)
    ]
    quarantined_df = read_quarantine(spark, args[3]).selectExpr("event_id", "dq_error")
    assert collect_rows(quarantined_df) == [("unlisted", "bad_price")]
    assert recover_quarantined_rows(*args).isEmpty()


def test_daily_totals_update_is_idempotent_and_preserves_other_partitions(
    spark, events, tmp_path
):
    totals = DailyTotals(spark, str(tmp_path / "totals"))
    totals.build(
        events(make_stored_event("a"), make_stored_event("b", event_time=at(days=-1)))
    )
    unaffected_folders = totals.folders(["2025-03-31"])
    for _ in range(2):
        totals.add(events(make_stored_event("c")), Batch("feed", 0))
        assert collect_rows(totals.read().selectExpr("views", "new_events")) == [
            (1, 0),
            (2, 1),
        ]
    assert totals.folders(["2025-03-31"]) == unaffected_folders


def test_lookups_push_down_filters_and_prune_partitions(spark, events, tmp_path):
    df = events(
        *(
            make_stored_event(f"e{n}", user_id=n, event_time=at(days=-n))
            for n in range(6)
        )
    )
    by_time_path = str(tmp_path / "time")
    by_user_path = str(tmp_path / "user")
    lookups.write_by_time(df, by_time_path)
    lookups.write_by_user(df, by_user_path)
    latest_df = lookups.read_time_range(
        spark, by_time_path, *lookups.get_latest_time_range(df, timedelta(days=2))
    )
    user_events_df = lookups.read_user_events(spark, by_user_path, 3)
    assert (
        "PushedFilters: [IsNotNull(event_time), GreaterThan(event_time"
        in get_physical_plan(latest_df)
    )
    assert (
        "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,3)]"
        in get_physical_plan(user_events_df)
    )

    (bucket,) = (
        spark.range(3, 4)
        .select(lookups.user_bucket("id", lookups.NUM_USER_BUCKETS))
        .first()
    )
    required_partition_suffixes = (
        "=2025-03-30",
        "=2025-03-31",
        "=2025-04-01",
        f"={bucket}",
    )
    for path in Path(tmp_path).rglob("*.parquet"):
        if not path.parent.name.endswith(required_partition_suffixes):
            path.write_bytes(b"destroyed for the test")
    assert ids(latest_df) == ["e0", "e1"]
    assert ids(user_events_df) == ["e3"]


def test_append_metadata_io_does_not_grow_with_batch_count(
    table, events, tmp_path, monkeypatch
):
    def measure_append_io(batch_id):
        io_sizes = []
        glob = Folder._glob
        publish = Folder.publish
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder,
                "_glob",
                lambda *args: io_sizes.append(len(glob(*args))) or glob(*args),
            )
            patch.setattr(
                Folder,
                "publish",
                lambda *args: io_sizes.append(len(args[2])) or publish(*args),
            )
            table.store(
                events(make_stored_event(f"e{batch_id}")),
                Batch("w", batch_id),
                new_to_writer=True,
            )
        return io_sizes

    table.hand_over("w", str(tmp_path / "ids"))
    baseline_io = measure_append_io(0)
    for batch_id in range(1, 1000):
        Path(table.path, "event_date=2025-04-01", f"write=0-{batch_id}").mkdir()
        Path(
            table.swaps.aside.path, "notes", "batches", "w", f"{batch_id:012d}.json"
        ).touch()
    assert measure_append_io(1000) == baseline_io


def test_partial_object_store_move_is_completed_on_retry(table, events, monkeypatch):
    def simulate_partial_move(folder, source, target):
        Path(folder.path, target).mkdir()
        shutil.copy(
            min(Path(folder.path, source).glob("*.parquet")), Path(folder.path, target)
        )
        raise KeyboardInterrupt

    one_row_per_file = overridden(
        table.spark, {"spark.sql.files.maxRecordsPerFile": "1"}
    )
    with one_row_per_file, monkeypatch.context() as patch, pytest.raises(
        KeyboardInterrupt
    ):
        patch.setattr(Folder, "move", simulate_partial_move)
        table.insert_new(events(make_stored_event("a"), make_stored_event("b")))
    assert table.insert_new(
        events(make_stored_event("a"), make_stored_event("b"))
    ).isEmpty()
    assert ids(table.read()) == ["a", "b"]


def test_read_users_pushes_down_filter_to_files_sorted_by_user(table, events):
    table.insert_new(
        events(*(make_stored_event(f"e{n}", user_id=n * 7 % 10) for n in range(10)))
    )
    assert [row.user_id for row in table.read().collect()] == list(range(10))
    assert "PushedFilters: [In(user_id, [1,7])]" in get_physical_plan(
        table.read_users([1, 7])
    )
    assert ids(table.read_users([1, 7])) == ["e1", "e3"]


def test_interrupted_archival_can_be_retried(
    spark, table, events, tmp_path, monkeypatch
):
    table.insert_new(
        events(make_stored_event("old", event_time=at(-1)), make_stored_event("recent"))
    )
    archived_table = ArchivedTable(
        table, EventTable(spark, str(tmp_path / "archive")), at()
    )
    archived_table.create()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(table, "rewrite", None)
        archived_table.move_old()
    batch_df = events(
        make_stored_event("old"),
        *(
            make_stored_event(event_id, event_time=at(-9))
            for event_id in ("recent", "late")
        ),
    )
    for expected_new_ids in (["late"], []):
        archived_table.move_old()
        assert ids(archived_table.insert_new(batch_df)) == expected_new_ids
        assert (ids(table.read()), ids(archived_table.archive.read())) == (
            ["recent"],
            ["late", "old"],
        )


def test_interrupted_erasure_can_be_retried_and_removes_all_user_data(
    spark, events, monkeypatch
):
    run_folder = RunFolder(spark, "erasure")
    rows = [
        make_stored_event("gone", user_id=7),
        make_stored_event("stays"),
        make_stored_event("elsewhere", event_time=at(days=-1)),
    ]
    table = EventTable.holding(events(*rows), f"{run_folder.path}/events")
    quarantine_path = f"{run_folder.path}/bad"
    rejected_rows = [
        make_stored_event("other", user_id=7),
        make_stored_event("gone", user_id=None),
    ]
    rejected_rows += [make_stored_event("stays", user_id=None)] * 2
    events(*rejected_rows).write.parquet(quarantine_path)
    unaffected_folders = table.folders(["2025-03-31"])
    users_df = events(*rejected_rows)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(table, "rewrite", None)
        erase_users(users_df, table, quarantine_path)
    monkeypatch.setattr("eventdock.batch.erasure.MAX_BROADCAST_ROWS", 0)
    assert f"{table.path}.aside/retired" in erase_users(
        users_df, table, quarantine_path
    )
    run_folder.delete_superseded()
    all_files_df = spark.read.schema("event_id string").parquet(
        run_folder.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert ids(all_files_df) == ["elsewhere", *["stays"] * 3]
    assert table.folders(["2025-03-31"]) == unaffected_folders
