"""Daily sales per product, updated incrementally with each load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from eventdock.functions.measures import event_date, sales, sales_rollup_aggregates
from eventdock.functions.money import TOTAL_TYPE
from eventdock.sources.parquet_table import ParquetTable
from eventdock.sources.target import Batch

_SCHEMA = (
    "event_date date, product_id bigint, views bigint, purchases bigint, "
    f"revenue {TOTAL_TYPE}, new_events bigint"
)


class DailyTotals(ParquetTable):
    """One row per date and product. ``new_events`` counts events merged since the last full build."""

    FIELDS = ("event_id", "event_time", "event_type", "product_id", "total_amount")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _SCHEMA, col("event_date"), sort_by=["product_id"]
        )

    def build(self, events: DataFrame) -> None:
        """Recompute all totals from the event table."""
        self.create()
        self.write(
            _aggregate_totals(events, new_events=lit(0).cast("bigint")),
            replacing=self.folders(),
        )

    def add(self, new_events: DataFrame, batch: Batch) -> None:
        """Merge a batch's new events into the totals by event date. Idempotent per batch."""
        self.merge(
            _aggregate_totals(new_events, new_events=count("*")), _added_up, batch
        )


def _aggregate_totals(events: DataFrame, new_events: Column) -> DataFrame:
    return events.groupBy(event_date(), "product_id").agg(
        *sales(), new_events.alias("new_events")
    )


def _added_up(old: DataFrame, new: DataFrame) -> DataFrame:
    return (
        old.unionByName(new)
        .groupBy("event_date", "product_id")
        .agg(*sales_rollup_aggregates(), F.sum("new_events").alias("new_events"))
    )
