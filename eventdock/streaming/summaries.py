"""Summary tables maintained by streaming queries.

Each micro-batch is applied exactly once. Late rows are never dropped, so the results don't depend
on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, window

from eventdock.functions.measures import producer, sales, sales_rollup_aggregates
from eventdock.functions.money import TOTAL_TYPE
from eventdock.functions.times import utc_date
from eventdock.operators.acceptance import candidates, get_valid_deliveries
from eventdock.operators.cleaning import clean
from eventdock.operators.quality import label, rejection_counts
from eventdock.schema import TRIGGER_SECONDS
from eventdock.sources.parquet_table import ChangeLogTable, ParquetTable
from eventdock.sources.target import Batch
from eventdock.streaming.dedup import first_sightings, with_copy_counts
from eventdock.streaming.queries import Running, write_batches

SALES_WINDOW = "10 minutes"
SALES_SLIDE = "5 minutes"

ALERT_WINDOW = "10 minutes"
ALERT_MIN_ROWS = 10
ALERT_MIN_RATE = 1 / 8

_SALES_SCHEMA = f"views bigint, purchases bigint, revenue {TOTAL_TYPE}"


class WindowSales(ParquetTable):
    """Views, purchases and revenue per category over sliding event-time windows."""

    _KEYS = ("window_start", "category")

    def __init__(self, spark: SparkSession, path: str):
        schema = f"window_start timestamp, category string, {_SALES_SCHEMA}"
        super().__init__(
            spark, path, schema, utc_date("window_start"), ["window_start"]
        )

    def follow(
        self,
        feed_df: DataFrame,
        checkpoint_dir: str,
        trigger_seconds: float | None = TRIGGER_SECONDS,
    ) -> Running:
        """Update the table from a streaming feed, counting each valid event once.

        Conflicting duplicates are resolved as in a load: keep the earliest record from the first
        micro-batch that contains the event.
        """
        self.create()
        columns = ["event_time", "event_type", "category", "total_amount"]
        stream_df = with_copy_counts(candidates(get_valid_deliveries(feed_df), columns))
        query = write_batches(
            stream_df, self._update, checkpoint_dir, trigger_seconds, "update"
        )
        return Running(self.spark, sales=query)

    def _update(self, batch_df: DataFrame, batch: Batch) -> None:
        changes_df = (
            first_sightings(batch_df)
            .withColumn(
                "window_start", window("event_time", SALES_WINDOW, SALES_SLIDE).start
            )
            .groupBy(*self._KEYS)
            .agg(*sales())
        )
        self.merge(changes_df, self._added_up, batch)

    def _added_up(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(changes_df)
            .groupBy(*self._KEYS)
            .agg(*sales_rollup_aggregates())
        )


class ErrorAlerts(ParquetTable):
    """Alerts for high rejection rates, per producer and landing-time window."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "folder string, window_start timestamp, n_rows bigint, rejected bigint, "
            "error_rate double"
        )
        super().__init__(
            spark, path, schema, utc_date("window_start"), ["window_start"]
        )

    def follow(
        self,
        feed_df: DataFrame,
        checkpoint_dir: str,
        trigger_seconds: float | None = TRIGGER_SECONDS,
        watermark_delay: str | None = None,
    ) -> Running:
        """Raise alerts from a streaming feed, retracting any whose rate drops below the threshold.

        The query keeps two counts in state per producer and window. If there is a bound on how far
        out of landing order files are read, pass it as ``watermark_delay`` to evict older state.
        """
        self.create()
        labelled_df = label(clean(feed_df))
        if watermark_delay:
            labelled_df = labelled_df.withWatermark("landed_at", watermark_delay)
        counts_df = (
            labelled_df.groupBy(producer(), window("landed_at", ALERT_WINDOW))
            .agg(*rejection_counts())
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        query = write_batches(
            counts_df, self._update, checkpoint_dir, trigger_seconds, "update"
        )
        return Running(self.spark, alerts=query)

    def _update(self, counts_df: DataFrame, batch: Batch) -> None:
        self.merge(counts_df, self._revised, batch)

    def _revised(self, alerts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        should_alert = (col("n_rows") >= ALERT_MIN_ROWS) & (
            col("error_rate") >= ALERT_MIN_RATE
        )
        unchanged_df = alerts_df.join(
            counts_df, ["folder", "window_start"], "left_anti"
        )
        return unchanged_df.unionByName(counts_df.filter(should_alert))


class UserTotals(ChangeLogTable):
    """Merge-on-read totals per user. Each micro-batch writes one row per user in that batch."""

    FIELDS = (
        "event_id",
        "event_time",
        "user_id",
        "event_type",
        "product_id",
        "total_amount",
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"user_id bigint, {_SALES_SCHEMA}, first_seen timestamp, "
            "latest struct<event_time: timestamp, event_id: string, product_id: bigint>"
        )
        super().__init__(spark, path, schema, lit(0), ["user_id"], self._added_up)

    def follow(
        self,
        events_df: DataFrame,
        checkpoint_dir: str,
        trigger_seconds: float | None = TRIGGER_SECONDS,
    ) -> Running:
        """Upsert user totals from a stream of stored events.

        An older event never replaces a newer one as a user's latest event.
        """
        self.create()
        query = write_batches(events_df, self._update, checkpoint_dir, trigger_seconds)
        return Running(self.spark, users=query)

    def current(self) -> DataFrame:
        """Return each user's totals, first and last event time, and last product."""
        return (
            self.fold(self.read())
            .withColumn("last_seen", col("latest.event_time"))
            .withColumn("last_product_id", col("latest.product_id"))
            .drop("latest")
        )

    def _update(self, events_df: DataFrame, batch: Batch) -> None:
        changes_df = events_df.groupBy("user_id").agg(
            *sales(),
            F.min("event_time").alias("first_seen"),
            F.max(struct("event_time", "event_id", "product_id")).alias("latest"),
        )
        if not self.has(batch):
            self.write(changes_df, batch=batch)
        self.tidy(batch)

    def _added_up(self, changes_df: DataFrame) -> DataFrame:
        min_max_aggregates = F.min("first_seen").alias("first_seen"), F.max(
            "latest"
        ).alias("latest")
        return changes_df.groupBy("user_id").agg(
            *sales_rollup_aggregates(), *min_max_aggregates
        )
