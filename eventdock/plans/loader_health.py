"""Loader health reports built from the metrics logs."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.operators.acceptance import get_accepted_events
from eventdock.plans.feed import ACCEPT_EVENTS_SQL
from eventdock.plans.table_audits import LATENCY_SQL
from eventdock.reports import loader_health
from eventdock.sources import datasets
from eventdock.sources.metrics_log import parse_lines


def read_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each metrics log line into typed columns, flagging malformed lines."""
    return parse_lines(datasets.batch_log(spark, data_dir))


ENTRIES_SQL = r"""
WITH objects AS (
    SELECT log_name, line_no, if(json_valid(line), line, '{}') AS j FROM batch_log
), typed AS (
    SELECT log_name, line_no,
           try_cast(regexp_extract(j -> 'batch_id', '^-?\d+$') AS BIGINT) AS batch_id,
           try_cast(regexp_extract(j -> 'rows', '^-?\d+$') AS BIGINT) AS n_rows,
           try_cast((j -> 'batch_time_sec') || '' AS DOUBLE) AS batch_time_sec,
           try_cast((j -> 'rows_per_sec') || '' AS DOUBLE) AS rows_per_sec,
           try_cast((j -> 'avg_event_latency_sec') || '' AS DOUBLE) AS avg_event_latency_sec,
           try_cast(regexp_extract(j ->> 'timestamp_utc', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
                    AS TIMESTAMPTZ) AS logged_at
    FROM objects
)
SELECT * FROM typed
WHERE batch_id IS NOT NULL AND n_rows IS NOT NULL AND batch_time_sec IS NOT NULL
  AND logged_at IS NOT NULL
"""

READ_METRICS_LOG_SQL = f"""
SELECT log_name, line_no, batch_id IS NOT NULL AS is_entry, e.* EXCLUDE (log_name, line_no)
FROM batch_log LEFT JOIN ({ENTRIES_SQL}) e USING (log_name, line_no)
"""


def batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batch size, duration, throughput and trigger interval overruns per loader."""
    return loader_health.summarize_batch_health(datasets.batch_log(spark, data_dir))


BATCH_HEALTH_SQL = f"""
SELECT log_name, count(batch_id) AS batches, count(*) - count(batch_id) AS damaged_lines,
       min(n_rows) AS min_rows, max(n_rows) AS max_rows,
       min(batch_time_sec) AS min_time_sec, max(batch_time_sec) AS max_time_sec,
       min(rows_per_sec) AS min_rate, max(rows_per_sec) AS max_rate,
       count(*) FILTER (batch_time_sec >= 10) AS overruns
FROM ({READ_METRICS_LOG_SQL}) GROUP BY ALL
"""


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event table's row count with the loaders' logged total, in a single row."""
    return loader_health.reconcile_row_counts(
        datasets.stored_events(spark, data_dir), datasets.batch_log(spark, data_dir)
    )


RECONCILE_TOTALS_SQL = f"""
SELECT *, stored_rows - logged_rows AS diff
FROM (SELECT count(*) AS batches, coalesce(sum(n_rows), 0)::BIGINT AS logged_rows,
             (SELECT count(*) FROM stored_events) AS stored_rows,
             sum(n_rows * avg_event_latency_sec)
                 / nullif(sum(n_rows) FILTER (avg_event_latency_sec IS NOT NULL), 0)
                 AS avg_event_latency_sec
      FROM ({ENTRIES_SQL}))
"""


def reconcile_stored_and_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event table's daily row counts with the counts logged by the loaders."""
    return loader_health.reconcile_by_date(
        datasets.stored_events(spark, data_dir), datasets.batch_log(spark, data_dir)
    )


RECONCILE_STORED_AND_LOGGED_SQL = f"""
SELECT *, stored_rows - logged_rows AS diff,
       (sum(stored_rows - logged_rows) OVER (ORDER BY load_date))::BIGINT AS running_diff
FROM (
    SELECT load_date, coalesce(s.n, 0) AS stored_rows, coalesce(l.n, 0)::BIGINT AS logged_rows
    FROM (SELECT ingest_time::DATE AS load_date, count(*) AS n FROM stored_events GROUP BY ALL) s
    FULL JOIN (SELECT logged_at::DATE AS load_date, sum(n_rows) AS n
               FROM ({ENTRIES_SQL}) GROUP BY ALL) l USING (load_date))
"""


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily throughput, batch size and duration, latency and error rate."""
    return loader_health.summarize_daily_performance(
        datasets.stored_events(spark, data_dir),
        datasets.rejected_events(spark, data_dir),
        datasets.batch_log(spark, data_dir),
    )


PERFORMANCE_REPORT_SQL = f"""
WITH stored AS (
    SELECT ingest_time::DATE AS report_date, count(*) AS n_stored,
           count(*) / (60 * count(DISTINCT date_trunc('minute', ingest_time))) AS rows_per_sec,
           avg({LATENCY_SQL}) AS avg_latency_sec, max({LATENCY_SQL}) AS max_latency_sec
    FROM stored_events GROUP BY ALL
), rejected AS (
    SELECT ingest_time::DATE AS report_date, count(*) AS n_rejected
    FROM rejected_events GROUP BY ALL
), logged AS (
    SELECT logged_at::DATE AS report_date, min(n_rows) AS min_batch_rows,
           max(n_rows) AS max_batch_rows, min(batch_time_sec) AS min_batch_sec,
           max(batch_time_sec) AS max_batch_sec
    FROM ({ENTRIES_SQL}) GROUP BY ALL
)
SELECT report_date, coalesce(n_stored, 0) AS stored_rows, coalesce(n_rejected, 0) AS rejected_rows,
       rejected_rows / nullif(stored_rows + rejected_rows, 0) AS error_rate,
       rows_per_sec, avg_latency_sec, max_latency_sec, logged.* EXCLUDE (report_date)
FROM stored FULL JOIN rejected USING (report_date) FULL JOIN logged USING (report_date)
"""


def trigger_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a 10-second trigger on the feed and report each batch's size and mean latency."""
    feed = datasets.raw_events(spark, data_dir)
    return loader_health.simulate_trigger_batches(
        get_accepted_events(feed, fields=["event_time"])
    )


TRIGGER_BATCH_STATS_SQL = f"""
SELECT slot_start, row_number() OVER (ORDER BY slot_start) - 1 AS batch_id, count(*) AS n_rows,
       avg(floor(epoch(ingest_time)) - floor(epoch(event_time))) AS avg_event_latency_sec
FROM (SELECT *, to_timestamp(floor(epoch(ingest_time) / 10) * 10) AS slot_start
      FROM ({ACCEPT_EVENTS_SQL}))
GROUP BY slot_start
"""


def backlog_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a loader lagged its trigger, with peak backlog and whether it caught up."""
    return loader_health.find_backlog_periods(datasets.batch_log(spark, data_dir))


BACKLOG_BUILDUP_SQL = f"""
WITH drifting AS (
    SELECT *, sum(floor(batch_time_sec * 1000)::BIGINT - 10000) OVER in_log AS drift,
           lead(line_no) OVER in_log IS NOT NULL AS followed
    FROM ({ENTRIES_SQL}) WINDOW in_log AS (PARTITION BY log_name ORDER BY line_no)
), behind AS (
    SELECT *, drift - least(0, min(drift) OVER (PARTITION BY log_name ORDER BY line_no)) AS backlog
    FROM drifting
), grouped AS (
    SELECT *, count(*) FILTER (backlog = 0) OVER (PARTITION BY log_name ORDER BY line_no) AS stretch
    FROM behind
)
SELECT log_name, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS batches,
       sum(n_rows)::BIGINT AS n_rows, max(backlog)::BIGINT AS peak_backlog_ms,
       bool_and(followed) AS caught_up
FROM grouped WHERE backlog > 0 GROUP BY log_name, stretch
"""


def loader_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each loader's runs between checkpoint resets, including replayed batch counts."""
    return loader_health.summarize_loader_runs(datasets.batch_log(spark, data_dir))


LOADER_RUNS_SQL = f"""
WITH paired AS (
    SELECT *, lag(batch_id) OVER (PARTITION BY log_name ORDER BY line_no) AS last_id
    FROM ({ENTRIES_SQL})
), grouped AS (
    SELECT *, batch_id IS NOT DISTINCT FROM last_id AS replay,
           1 + count(*) FILTER (batch_id < last_id) OVER (PARTITION BY log_name ORDER BY line_no)
               AS run_no
    FROM paired
)
SELECT log_name, run_no, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) FILTER (NOT replay) AS batches, count(*) FILTER (replay) AS replays,
       (sum(n_rows) FILTER (NOT replay))::BIGINT AS n_rows,
       arg_min(batch_time_sec, line_no) AS first_batch_sec
FROM grouped GROUP BY ALL
"""


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each loader's fixed cost, per-row cost and row capacity per trigger interval."""
    return loader_health.fit_batch_time_model(datasets.batch_log(spark, data_dir))


BATCH_TIME_MODEL_SQL = f"""
WITH fitted AS (
    SELECT *, count(*) OVER log >= 3 AND min(n_rows) OVER log < max(n_rows) OVER log AS can_fit,
           if(can_fit, regr_intercept(batch_time_sec, n_rows) OVER log, NULL) AS fixed_sec,
           if(can_fit, regr_slope(batch_time_sec, n_rows) OVER log, NULL) AS sec_per_row
    FROM ({ENTRIES_SQL}) WINDOW log AS (PARTITION BY log_name)
)
SELECT log_name, count(*) AS batches, fixed_sec, sec_per_row,
       sqrt(avg((batch_time_sec - fixed_sec - sec_per_row * n_rows) ** 2)) AS rmse_sec,
       if(sec_per_row > 0, (10 - fixed_sec) / sec_per_row, NULL) AS capacity_rows
FROM fitted GROUP BY log_name, fixed_sec, sec_per_row
"""
