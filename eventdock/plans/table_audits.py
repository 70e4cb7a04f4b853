"""Audit queries for the stored event table."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.plans.feed import LABELLING_SQL
from eventdock.reports import table_audits
from eventdock.sources import datasets

LATENCY_SQL = "(epoch_us(ingest_time) - epoch_us(event_time)) / 1e6"


def audit_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row post-load audit of completeness, latency, event types and nonzero views."""
    return table_audits.audit(datasets.stored_events(spark, data_dir))


AUDIT_EVENT_TABLE_SQL = f"""
SELECT count(*) AS n, count(*) - count(event_time) AS null_event_time,
       avg({LATENCY_SQL}) AS avg_latency_sec, max({LATENCY_SQL}) AS max_latency_sec,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type NOT IN ('view', 'purchase')) AS other_types,
       count(*) FILTER (event_type = 'view' AND total_amount != 0) AS nonzero_views
FROM stored_events
"""


def event_time_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total and null ``event_time`` counts, reading only that column."""
    return table_audits.completeness(datasets.stored_events(spark, data_dir))


EVENT_TIME_COMPLETENESS_SQL = (
    f"SELECT n, null_event_time FROM ({AUDIT_EVENT_TABLE_SQL})"
)


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean and maximum latency from event time to ingest time."""
    return table_audits.latency_summary(datasets.stored_events(spark, data_dir))


LATENCY_SUMMARY_SQL = (
    f"SELECT avg_latency_sec, max_latency_sec FROM ({AUDIT_EVENT_TABLE_SQL})"
)


def stored_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows by event type, including unexpected types."""
    return table_audits.counts_by(datasets.stored_events(spark, data_dir))


STORED_COUNTS_BY_TYPE_SQL = (
    "SELECT event_type, count(*) AS n FROM stored_events GROUP BY ALL"
)


def views_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting stored views with a nonzero amount. The count should be 0."""
    events = datasets.stored_events(spark, data_dir)
    return table_audits.count_violations(events, table_audits.is_nonzero_view())


VIEWS_WITH_AMOUNT_SQL = f"SELECT nonzero_views AS n FROM ({AUDIT_EVENT_TABLE_SQL})"


def revalidate_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load rule violations missed by table constraints, with their ingest time range."""
    return table_audits.rule_breaches(datasets.stored_events(spark, data_dir))


REVALIDATE_STORED_EVENTS_SQL = f"""
WITH labelled AS (
    {LABELLING_SQL}
    FROM (SELECT * REPLACE (price::DOUBLE AS price, total_amount::DOUBLE AS total_amount),
                 s.total_amount AS amount
          FROM stored_events s)
)
SELECT coalesce(dq_error, 'nonzero_view') AS dq_error, count(*) AS n_events,
       sum(amount)::DECIMAL(22, 2) AS total_amount, min(ingest_time) AS first_stored_at,
       max(ingest_time) AS last_stored_at
FROM labelled WHERE dq_error IS NOT NULL OR (event_type = 'view' AND amount != 0) GROUP BY 1
"""


def overall_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the rows stored per second between the first and last ingest times."""
    return table_audits.throughput(
        datasets.stored_events(spark, data_dir), seconds=None
    )


OVERALL_THROUGHPUT_SQL = """
SELECT 1e6 * count(*) / nullif(epoch_us(max(ingest_time)) - epoch_us(min(ingest_time)), 0)
    AS rows_per_sec
FROM stored_events
"""


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active minute's rows per second, trailing-hour rate and preceding idle time."""
    return table_audits.throughput_per_minute(datasets.stored_events(spark, data_dir))


THROUGHPUT_PER_MINUTE_SQL = """
SELECT minute_start, n_rows, n_rows / 60 AS rows_per_sec,
       sum(n_rows) OVER (ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING) / 3600
           AS hour_rows_per_sec,
       date_diff('minute', lag(minute_start) OVER (ORDER BY minute_start), minute_start) - 1
           AS idle_minutes_before
FROM (SELECT date_trunc('minute', ingest_time) AS minute_start, count(*) AS n_rows
      FROM stored_events GROUP BY ALL)
"""


def hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly latency statistics to detect backlogs and producer clocks that run ahead."""
    return table_audits.hourly_latency(datasets.stored_events(spark, data_dir))


HOURLY_LATENCY_SQL = f"""
SELECT date_trunc('hour', ingest_time) AS hour_start, count(*) AS n_rows,
       avg(latency) AS avg_latency_sec, median(latency) AS median_latency_sec,
       max(latency) AS max_latency_sec, count(*) FILTER (latency < 0) AS ahead_rows,
       count(*) FILTER (latency > 600) AS slow_rows
FROM (SELECT ingest_time, {LATENCY_SQL} AS latency FROM stored_events) GROUP BY ALL
"""


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stored events don't match the catalog. No load rule checks this."""
    return table_audits.catalog_mismatches(
        datasets.stored_events(spark, data_dir), datasets.products(spark, data_dir)
    )


CATALOG_MISMATCHES_SQL = """
SELECT e.product_id, p.product_id IS NOT NULL AS in_catalog, count(*) AS n_events,
       sum((e.product_name != p.product_name)::INTEGER)::BIGINT AS name_differs,
       sum((e.category != p.category)::INTEGER)::BIGINT AS category_differs,
       sum((e.price != p.price)::INTEGER)::BIGINT AS price_differs
FROM stored_events e LEFT JOIN products p ON e.product_id = p.product_id
GROUP BY 1, 2 HAVING coalesce(name_differs + category_differs + price_differs, 1) > 0
"""
