"""Tests for streaming ingestion, using real file streams."""

import json
import os
import time
from dataclasses import replace
from datetime import datetime

import pytest

from eventdock.plans import feed
from eventdock.reports.loader_health import reconcile_row_counts
from eventdock.streaming.queries import Running, write_batches
from eventdock.streaming.replay import (
    compute_wave_boundaries,
    replay_files,
    replay_rows,
)
from tests.compare import collect_rows
from tests.rows import make_archived_files, make_df


def raise_simulated_failure(*args, **kwargs):
    raise RuntimeError("made to crash")


def test_at_most_one_batch_starts_per_trigger_interval(spark, tmp_path):
    rate_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    batches = []
    query = write_batches(
        rate_df, lambda df, batch: batches.append(batch), str(tmp_path), 1
    )
    with Running(spark, ticks=query) as job:
        while len(batches) < 6:
            job.wait(0.1)
    start_seconds = [
        int(datetime.fromisoformat(p.timestamp).timestamp())
        for p in query.recentProgress
    ]
    assert len(set(start_seconds)) == len(start_seconds) >= 5


def test_replay_wave_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr("eventdock.streaming.replay.ROWS_PER_CORE", 10)
    rows_per_wave = 10 * spark.sparkContext.defaultParallelism
    for n_rows, n_waves in ((rows_per_wave, 3), (20 * rows_per_wave, 20)):
        df = spark.range(n_rows).selectExpr("timestamp_micros(id) AS landed_at")
        bounds = [0, *compute_wave_boundaries(df), n_rows]
        assert len(bounds) - 1 == n_waves
        assert (
            max(end - start for start, end in zip(bounds, bounds[1:]))
            <= rows_per_wave + 2
        )


@pytest.mark.parametrize("records, n_waves", [(39, 4), (99, 10)])
def test_file_replay_waves_are_sized_by_line_count(
    spark, tmp_path, monkeypatch, records, n_waves
):
    monkeypatch.setattr("eventdock.streaming.replay.ROWS_PER_CORE", 200)
    rows = make_archived_files(20 * spark.sparkContext.defaultParallelism, records)
    assert (
        len(replay_files(make_df(spark, "landing_files", rows), str(tmp_path)).waiting)
        == n_waves
    )


def test_replay_splits_single_partition_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("eventdock.streaming.replay.ROWS_PER_CORE", 40)
    df = spark.range(80, numPartitions=1).selectExpr(
        "timestamp_micros(id) AS landed_at"
    )
    replay_rows(df, str(tmp_path), cuts=[])
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "waiting"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert [n_rows for _, n_rows in collect_rows(rows_per_file_df)] == [10] * 8
