"""Tests for reports, using inputs small enough to verify by hand."""

import random
from itertools import accumulate, groupby

from eventdock.plans.deliveries import unfinished_uploads
from eventdock.plans.feed_quality import changed_resends
from eventdock.plans.lateness import dedup_memory_tradeoff
from eventdock.reports import deliveries, lateness, loader_health
from eventdock.sources.metrics_log import entries
from tests.compare import assert_rows_equal, collect_records, collect_rows
from tests.rows import at, make_raw_event, make_df, make_log_line, make_log_rows


def test_log_timestamps_accept_any_iso_offset(spark):
    timestamps = [
        "2025-04-01T12:00Z",
        "2025-04-01T14:00:00+02",
        "2025-04-01T06:30:00.0-0530",
    ]
    log_df = make_df(
        spark,
        "batch_log",
        make_log_rows([make_log_line(timestamp_utc=text) for text in timestamps]),
    )
    assert collect_rows(entries(log_df).selectExpr("logged_at")) == [(at(),)] * 3


def test_backlog_periods_match_sequential_reference(spark):
    rng = random.Random(2)
    durations_sec = [rng.choice([1, 8, 10, 12, 19]) for _ in range(400)]
    backlogs_ms = list(
        accumulate(
            durations_sec,
            lambda acc, duration: max(0, acc + 1000 * duration - 10_000),
            initial=0,
        )
    )
    expected = []
    for has_backlog, group in groupby(
        range(1, 401), key=lambda line: backlogs_ms[line] > 0
    ):
        lines = list(group)
        if has_backlog:
            peak_ms = max(backlogs_ms[line] for line in lines)
            first_line, last_line = lines[0], lines[-1]
            expected.append(
                (
                    "log",
                    first_line,
                    last_line,
                    len(lines),
                    len(lines),
                    peak_ms,
                    last_line < 400,
                )
            )
    log_df = make_df(
        spark,
        "batch_log",
        make_log_rows(
            [make_log_line(rows=1, seconds=duration) for duration in durations_sec]
        ),
    )
    assert_rows_equal(
        collect_rows(loader_health.find_backlog_periods(log_df, block_lines=9)),
        expected,
    )


def test_temp_upload_matches_final_file_by_folder_and_sequence_number_or_by_stem(spark):
    file_names = [
        "a/events_20250401_120000_9.tmp",
        "a/events_20250401_120001_9.csv",
        "a/events_20250401_120002_9.csv",
        "b/events_20250401_120000_9.tmp",
        "loose.tmp",
        "loose.csv",
    ]
    files = [
        {"file_name": name, "landed_at": at(n), "body": ""}
        for n, name in enumerate(file_names)
    ]
    temp_uploads_df = deliveries.find_unfinished_uploads(
        make_df(spark, "landing_files", files)
    )
    assert [row["finished_at"] for row in collect_records(temp_uploads_df)] == [
        at(1),
        None,
        at(5),
    ]


def test_missed_duplicate_restarts_dedup_ttl(spark):
    duplicates = [
        make_raw_event(landed_at=at(minute)) for minute in (0, 120, 120, 120, 180, 181)
    ]
    ttl_stats_df = lateness.evaluate_dedup_ttls(
        make_df(spark, "raw_events", duplicates), [10, 60, 1440]
    )
    assert collect_rows(ttl_stats_df) == [
        (10, 5, 2, 0.4),
        (60, 5, 2, 0.4),
        (1440, 5, 0, 0.0),
    ]


def test_temp_upload_and_missed_duplicate_counts_on_large_sample(spark, large_dir):
    temp_uploads = collect_records(unfinished_uploads(spark, large_dir))
    assert (
        sum(upload["finished_at"] is not None for upload in temp_uploads)
        == len(temp_uploads)
        == 20
    )
    missed_duplicate_counts = [
        row["missed_repeats"]
        for row in collect_records(dedup_memory_tradeoff(spark, large_dir))
    ]
    assert missed_duplicate_counts == [899, 789, 685, 484, 261, 2]
