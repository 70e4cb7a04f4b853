"""Sessionize each user's events into visits, split by inactivity longer than ``VISIT_GAP``.

Visits are built by merging *intervals*: time spans from ``first_event`` to ``last_event`` that lie
within one visit. A user's events in a time slot of length ``VISIT_GAP`` form one interval, so even
the most active user's events reduce to at most 48 intervals a day before sorting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from eventdock.functions.times import MINUTE, add_seconds, time_bucket_index

VISIT_GAP = 30 * MINUTE


def with_time_slot(events: DataFrame) -> DataFrame:
    """Add each event's time bucket index as ``slot``."""
    return events.withColumn("slot", time_bucket_index("event_time", VISIT_GAP))


def aggregate_by_slot(events: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate events into one interval per user and slot, with the given ``measures``."""
    time_bounds = F.min("event_time").alias("first_event"), F.max("event_time").alias(
        "last_event"
    )
    return (
        with_time_slot(events).groupBy("user_id", "slot").agg(*time_bounds, *measures)
    )


def assign_visit_start(
    intervals: DataFrame, start_col: str = "first_event", end_col: str = "last_event"
) -> DataFrame:
    """Add ``visit_start`` to each interval. Intervals may overlap."""
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = isnull("_reached") | (
        col(start_col) > add_seconds("_reached", VISIT_GAP)
    )
    return (
        intervals.withColumn("_reached", max_previous_end)
        .withColumn(
            "visit_start", F.max(when(is_new_visit, col(start_col))).over(user_window)
        )
        .drop("_reached")
    )
