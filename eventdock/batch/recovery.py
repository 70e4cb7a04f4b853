"""Repair and reprocess quarantined events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from eventdock.batch.backfill import load_once
from eventdock.functions.measures import is_purchase
from eventdock.functions.text import lower_ascii
from eventdock.operators.cleaning import zero_view_amount
from eventdock.operators.quality import DEFAULT_RULES, Rule
from eventdock.operators.skew import lookup_join
from eventdock.schema import EVENT_FIELDS
from eventdock.sources.event_table import EventTable


def repair_rejected_rows(rejected_df: DataFrame, products: DataFrame) -> DataFrame:
    """Apply unambiguous fixes: lowercase the event type and fill in missing prices and totals."""
    list_prices = products.select(
        "product_id", col("price").cast("double").alias("list_price")
    )
    normalized_type = lower_ascii("event_type")
    computed_total = when(is_purchase(), col("price") * col("quantity"))
    return (
        lookup_join(
            rejected_df,
            list_prices,
            ["product_id"],
            xxhash64(*rejected_df.columns),
            "left",
        )
        .withColumns(
            {"event_type": normalized_type, "price": coalesce("price", "list_price")}
        )
        .transform(zero_view_amount)
        .withColumn("total_amount", coalesce("total_amount", computed_total))
        .select(*rejected_df.columns)
    )


def recover_quarantined_rows(
    rejected_df: DataFrame,
    products: DataFrame,
    table: EventTable,
    quarantine_dir: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Repair and revalidate quarantined rows, and return the events inserted into the table.

    Deduplication keeps the earliest quarantined row. Rows that still fail are written to
    ``quarantine_dir`` with their new rejection reason.
    """
    events = rejected_df.select(*EVENT_FIELDS, col("ingest_time").alias("landed_at"))
    return load_once(
        repair_rejected_rows(events, products), table, quarantine_dir, rules
    )
