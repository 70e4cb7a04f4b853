"""Deduplicate by event id, within a set of deliveries and against a table.

Deduplication uses an aggregate, so partial aggregation reduces hot keys before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from eventdock.operators.skew import MAX_BROADCAST_ROWS
from eventdock.schema import CONTENT_FIELDS, EVENT_FIELDS

# Duplicates are ordered by arrival. CSV deliveries have no row_id, so their fields break ties.
_PRECEDENCE = ("landed_at", "row_id", *EVENT_FIELDS)


def first_copies(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event, regardless of row order or partitioning."""
    return _deduplicate_by_event_id(deliveries, F.min)


def latest_copies(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery of each event."""
    return _deduplicate_by_event_id(deliveries, F.max)


def precedence_struct(columns: Sequence[str]) -> Column:
    """Build a struct of ``columns``, excluding the id, that sorts the earliest delivery first."""
    ordered_columns = dict.fromkeys([*_PRECEDENCE, *columns])
    return struct(
        *(name for name in ordered_columns if name in columns and name != "event_id")
    )


def is_correction(stored_row: Column) -> Column:
    """Check whether an event is newer than ``stored_row`` and has different content."""
    stored_content = struct(*(stored_row[name].alias(name) for name in CONTENT_FIELDS))
    has_changed = struct(*CONTENT_FIELDS) != stored_content
    return has_changed & (col("ingest_time") > stored_row["ingest_time"])


def filter_new_events(
    events: DataFrame, stored: DataFrame, n_events: int | None = None
) -> DataFrame:
    """Drop the events whose id is in ``stored``. Pass ``n_events`` if the row count is known."""
    stored_keys = prefilter_stored_events(stored.select("event_id"), events, n_events)
    return events.join(stored_keys, "event_id", "left_anti")


def prefilter_stored_events(
    stored: DataFrame, events: DataFrame, n_events: int | None
) -> DataFrame:
    """Return a superset of the ``stored`` rows that match ``events`` on the event id.

    If ``n_events`` is within the broadcast limit, a broadcast semi join on the id hashes filters
    the table as it is scanned, so a small load never shuffles a large table.
    """
    if n_events is None or n_events > MAX_BROADCAST_ROWS:
        return stored
    key_hash = xxhash64("event_id")
    incoming = broadcast(events.select(key_hash.alias("incoming_hash")))
    return stored.join(incoming, key_hash == col("incoming_hash"), "left_semi")


def _deduplicate_by_event_id(
    deliveries: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    return (
        deliveries.groupBy("event_id")
        .agg(agg_func(precedence_struct(deliveries.columns)).alias("copy"))
        .select("event_id", "copy.*")
    )
