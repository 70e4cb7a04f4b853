"""Clean, validate and deduplicate a feed into rows for the event table.

A *feed* is a DataFrame of the eleven raw event fields, plus ``landed_at`` and, where the source
numbers its records, ``row_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from eventdock.operators.cleaning import clean, conform
from eventdock.operators.dedup import first_copies, latest_copies
from eventdock.operators.quality import label, filter_valid_rows
from eventdock.operators.skew import prefilter_groups
from eventdock.schema import EVENT_FIELDS, STORED_COLUMNS


def get_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the cleaned rows that pass the default rules, including duplicates."""
    return filter_valid_rows(label(clean(feed)))


def get_duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Return the valid deliveries of duplicated events, with rare false positives.

    Duplicates are detected from the id hashes alone, so only the matching rows are cleaned.
    """
    return get_valid_deliveries(
        prefilter_groups(feed, ["event_id"], "row_id", count("*") > 1)
    )


def candidates(
    valid_df: DataFrame, fields: Sequence[str] = STORED_COLUMNS
) -> DataFrame:
    """Project valid rows to the given stored fields and the columns needed for deduplication."""
    required_columns = {"event_id", "landed_at", "row_id", *fields}
    if "row_id" not in valid_df.columns:
        required_columns.update(EVENT_FIELDS)
    return conform(
        valid_df.drop(
            *(name for name in valid_df.columns if name not in required_columns)
        )
    )


def get_accepted_events(
    feed: DataFrame, latest: bool = False, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return each event's first or latest valid delivery, with ``landed_at`` as ``ingest_time``.

    Spark can't prune unused columns through the deduplication, so pass only the ``fields`` needed.
    """
    deduplicate = latest_copies if latest else first_copies
    deduplicated = deduplicate(candidates(get_valid_deliveries(feed), fields))
    return deduplicated.select(*fields, col("landed_at").alias("ingest_time"))
