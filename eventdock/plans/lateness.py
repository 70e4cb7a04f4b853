"""Reports on late-arriving events and duplicates, used to tune the watermark delay."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.operators.acceptance import (
    get_duplicate_deliveries,
    get_valid_deliveries,
)
from eventdock.plans.feed import ACCEPT_EVENTS_SQL, VALID_SQL
from eventdock.reports import lateness
from eventdock.sources import datasets


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid rows that arrive behind a 10-minute event-time watermark."""
    return lateness.late_rows(
        get_valid_deliveries(datasets.raw_events(spark, data_dir))
    )


FRONTIER_SQL = f"""
SELECT *, max(event_time) OVER (ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
              AS frontier
FROM ({VALID_SQL})
"""

LATE_EVENTS_SQL = f"""
SELECT row_id, event_id, event_time, frontier - INTERVAL 10 MINUTE AS watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS behind_sec
FROM ({FRONTIER_SQL}) WHERE event_time <= watermark
"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows, events and revenue that each of six watermark delays would drop."""
    return lateness.evaluate_watermark_delays(
        get_valid_deliveries(datasets.raw_events(spark, data_dir))
    )


WATERMARK_DELAY_TRADEOFF_SQL = f"""
WITH delays AS (SELECT unnest([1, 5, 10, 20, 60, 1440]) AS delay_minutes), judged AS (
    SELECT delay_minutes, event_id, count(*) AS copies,
           count(*) FILTER (event_time <= frontier - to_minutes(delay_minutes)) AS late
    FROM (SELECT *, unnest([1, 5, 10, 20, 60, 1440]) AS delay_minutes FROM ({FRONTIER_SQL}))
    GROUP BY ALL
)
SELECT delay_minutes, coalesce(sum(late), 0)::BIGINT AS late_rows,
       sum(late) / sum(copies) AS late_share, count(*) FILTER (late = copies) AS lost_events,
       coalesce(sum(total_amount) FILTER (late = copies), 0)::DECIMAL(22, 2) AS lost_amount
FROM delays LEFT JOIN judged USING (delay_minutes) LEFT JOIN ({ACCEPT_EVENTS_SQL}) USING (event_id)
GROUP BY ALL
"""


def dedup_memory_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that would be missed under each of six deduplication state TTLs."""
    return lateness.evaluate_dedup_ttls(
        get_duplicate_deliveries(datasets.raw_events(spark, data_dir))
    )


DEDUP_MEMORY_TRADEOFF_SQL = f"""
WITH RECURSIVE valid AS MATERIALIZED ({VALID_SQL}), passed AS (
    SELECT event_id, unnest([1, 5, 10, 20, 60, 1440]) AS span, false AS again,
           min(landed_at) AS since
    FROM valid GROUP BY event_id
    UNION ALL
    SELECT event_id, span, true, min(landed_at) FROM passed JOIN valid USING (event_id)
    WHERE landed_at > since + to_minutes(span) GROUP BY event_id, span
)
SELECT *, missed_repeats / nullif(repeats, 0) AS missed_share
FROM (SELECT memory_minutes, (SELECT count(*) - count(DISTINCT event_id) FROM valid) AS repeats,
             (SELECT count(*) FROM passed WHERE again AND span = memory_minutes) AS missed_repeats
      FROM (SELECT unnest([1, 5, 10, 20, 60, 1440]) AS memory_minutes))
"""
