"""Copies of the event table optimized for specific access patterns, similar to database indexes.

Lookups skip most data through partition pruning, and most of the rest through the min/max
statistics of the sorted Parquet files.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros, xxhash64

from eventdock.functions import ColumnOrName
from eventdock.functions.times import EPOCH, timestamp_literal, utc_date
from eventdock.schema import STORED_SCHEMA
from eventdock.session import overridden
from eventdock.sources.folder import Folder
from eventdock.sources.parquet_table import WRITE_SETTINGS

NUM_USER_BUCKETS = 32

_BUCKETS_FILE = "_buckets.txt"


def write_by_time(events: DataFrame, path: str) -> None:
    """Write events to a new folder, partitioned by date and sorted by event time."""
    events_with_date = events.withColumn("event_date", utc_date("event_time"))
    _write_partitioned(events_with_date, path, "event_date", ["event_time"])


def read_time_range(
    spark: SparkSession, path: str, after: datetime, until: datetime
) -> DataFrame:
    """Read events in the time range ``(after, until]``. Both bounds must be timezone-aware."""
    start = timestamp_literal(after)
    end = timestamp_literal(until)
    return (
        spark.read.schema(f"{STORED_SCHEMA}, event_date date")
        .parquet(path)
        .filter(col("event_date").between(utc_date(start), utc_date(end)))
        .filter((col("event_time") > start) & (col("event_time") <= end))
        .drop("event_date")
    )


def get_latest_time_range(
    events: DataFrame, duration: timedelta
) -> tuple[datetime, datetime]:
    """Return the range of ``duration`` ending at the latest event, or an empty range if none."""
    (micros,) = events.agg(unix_micros(F.max("event_time"))).first()
    if micros is None:
        return EPOCH, EPOCH
    latest_time = EPOCH + timedelta(microseconds=micros)
    return latest_time - duration, latest_time


def write_by_user(
    events: DataFrame, path: str, num_buckets: int = NUM_USER_BUCKETS
) -> None:
    """Write events to a new folder, hash-partitioned by user ID and sorted by user and time."""
    bucketed = events.withColumn("user_bucket", user_bucket("user_id", num_buckets))
    _write_partitioned(bucketed, path, "user_bucket", ["user_id", "event_time"])
    Folder(events.sparkSession, path).publish_text(_BUCKETS_FILE, str(num_buckets))


def read_user_events(spark: SparkSession, path: str, user_id: int | None) -> DataFrame:
    """Read one user's events. The result is empty if ``user_id`` is ``None``."""
    num_buckets = int(Folder(spark, path).read_text(_BUCKETS_FILE))
    user = lit(user_id).cast("bigint")
    return (
        spark.read.schema(f"{STORED_SCHEMA}, user_bucket bigint")
        .parquet(path)
        .filter(
            (col("user_bucket") == user_bucket(user, num_buckets))
            & (col("user_id") == user)
        )
        .drop("user_bucket")
    )


def user_bucket(user_id: ColumnOrName, num_buckets: int) -> Column:
    """Return the hash bucket for a bigint user ID."""
    return pmod(xxhash64(user_id), num_buckets)


def _write_partitioned(
    events: DataFrame, path: str, partition_by: str, sort_by: list[str]
) -> None:
    # Range partitioning produces non-overlapping files. Using the unique event ID as the last sort
    # key lets a skewed user or timestamp be split across multiple files.
    sort_keys = [partition_by, *sort_by, "event_id"]
    sorted_events = events.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with overridden(events.sparkSession, WRITE_SETTINGS):
        sorted_events.write.partitionBy(partition_by).parquet(path)
