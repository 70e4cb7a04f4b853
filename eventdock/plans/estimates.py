"""Approximate queries based on compact sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventdock.operators.key_screen import (
    build_bloom_filter,
    verify_bloom_matches,
    probe_bloom_filter,
)
from eventdock.reports import estimates
from eventdock.sources import datasets
from eventdock.workspace import new_run_folder


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and overall, without sorting the table."""
    return estimates.estimate_latency_percentiles(
        datasets.stored_events(spark, data_dir)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct users from stored daily sketches."""
    sketches_path = new_run_folder(spark, "user_sketches")
    estimates.write_user_sketches(
        datasets.stored_events(spark, data_dir), sketches_path
    )
    return estimates.active_users(spark, sketches_path)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with at least 1% of the feed, such as shared logins or crawlers."""
    return estimates.find_heavy_users(datasets.raw_events(spark, data_dir))


APPROX_HEAVY_USERS_SQL = """
SELECT user_id, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 100 * est_rows >= total_rows
"""


def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's ids against a Bloom filter of the stored ids, then verify the matches."""
    filter_path = new_run_folder(spark, "key_screen")
    stored = datasets.stored_events(spark, data_dir)
    build_bloom_filter(stored, filter_path)
    ids = (
        datasets.raw_events(spark, data_dir)
        .select("event_id")
        .filter(col("event_id") != "")
    )
    return verify_bloom_matches(
        probe_bloom_filter(spark, ids.distinct(), filter_path), stored
    )
