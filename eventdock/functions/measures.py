"""Shared business metrics, dimensions and predicates over the event table's columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lower, substring_index, trim, when

from eventdock.functions.money import total
from eventdock.functions.times import seconds_between, utc_date, whole_seconds_between
from eventdock.schema import UNKNOWN_SESSION


def is_view() -> Column:
    """Return true where ``event_type`` is exactly ``view``."""
    return col("event_type") == "view"


def is_purchase() -> Column:
    """Return true where ``event_type`` is exactly ``purchase``."""
    return col("event_type") == "purchase"


def has_session() -> Column:
    """Return false where the producer sent the placeholder instead of a session id."""
    return col("session_id") != UNKNOWN_SESSION


def event_date() -> Column:
    """Return the UTC date of ``event_time``, aliased as ``event_date``."""
    return utc_date("event_time").alias("event_date")


def normalized_category() -> Column:
    """Trim and lowercase the category, since case and padding vary between producers."""
    return lower(trim("category"))


def producer() -> Column:
    """Return a feed row's producer run (its file's top-level directory), aliased as ``folder``."""
    return substring_index("file_name", "/", 1).alias("folder")


def latency() -> Column:
    """Return event-to-ingest latency in fractional seconds, as reported by audits."""
    return seconds_between("event_time", "ingest_time")


def batch_latency() -> Column:
    """Return event-to-ingest latency as loaders log it, truncating both times to seconds first."""
    return whole_seconds_between("event_time", "ingest_time")


def latency_aggregates() -> list[Column]:
    """Return the ``avg_latency_sec`` and ``max_latency_sec`` aggregates."""
    return [
        avg(latency()).alias("avg_latency_sec"),
        F.max(latency()).alias("max_latency_sec"),
    ]


def views() -> Column:
    """Count view events as ``views``."""
    return count_if(is_view()).alias("views")


def purchases() -> Column:
    """Count purchase events as ``purchases``."""
    return count_if(is_purchase()).alias("purchases")


def revenue() -> Column:
    """Sum ``total_amount`` over purchase events as ``revenue``."""
    return total(when(is_purchase(), col("total_amount"))).alias("revenue")


def sales() -> list[Column]:
    """Return the ``views``, ``purchases`` and ``revenue`` aggregates for a group of events."""
    return [views(), purchases(), revenue()]


def sales_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the :func:`sales` metrics from a finer grain."""
    return [
        F.sum("views").alias("views"),
        F.sum("purchases").alias("purchases"),
        total("revenue").alias("revenue"),
    ]
