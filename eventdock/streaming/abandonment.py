"""Detect visits that timed out without a purchase, as events arrive.

Spark's session windows either drop late events or re-emit every session in each micro-batch.
Instead, visits are stored in a change log partitioned by the day on which they end. A row with
``change`` 1 inserts a visit, and the same row with -1 retracts it. A micro-batch recomputes only
its own users, in the partitions that its events can affect, and appends the delta. A late event can
therefore still extend, merge or retract reported visits without rewriting any others.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, unix_micros, when

from eventdock.functions.measures import purchases
from eventdock.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket_index,
)
from eventdock.operators.skew import MAX_BROADCAST_ROWS
from eventdock.operators.visits import VISIT_GAP, aggregate_by_slot, assign_visit_start
from eventdock.schema import STORED_TYPES, TRIGGER_SECONDS
from eventdock.sources.parquet_table import ChangeLogTable
from eventdock.sources.target import Batch
from eventdock.streaming.queries import Running, write_batches

_VISIT_SCHEMA = (
    "user_id bigint, visit_start timestamp, visit_end timestamp, n_events bigint, "
    f"max_price {STORED_TYPES['price']}"
)

# The few visits longer than a day (e.g. shared accounts) can be affected by much older events. They
# go in this sentinel partition, which no timestamp maps to and which every micro-batch reads.
_LONG_VISITS_PARTITION = -(10**9)

# Epoch microseconds earlier than any event timestamp.
_MIN_TIME_SENTINEL = -(2**62)


class AbandonedVisits:
    """Maintains two tables in one folder: all ``visits`` so far, and the ``abandoned`` subset."""

    FIELDS = ("event_time", "user_id", "event_type", "price")

    def __init__(self, spark: SparkSession, path: str):
        def build_table(name: str, columns: str) -> ChangeLogTable:
            schema = f"{columns}, change bigint"
            return ChangeLogTable(
                spark,
                f"{path}/{name}",
                schema,
                _partition_day_expr(),
                ["user_id"],
                _compute_net_changes,
            )

        self.spark = spark
        self.abandoned = build_table("abandoned", _VISIT_SCHEMA)
        self.visits = build_table("visits", f"{_VISIT_SCHEMA}, purchases bigint")
        self._newest: int | None = None

    def follow(
        self,
        events: DataFrame,
        checkpoint_dir: str,
        trigger_seconds: float | None = TRIGGER_SECONDS,
    ) -> Running:
        """Start updating both tables from a stream of stored events, which may be out of order."""
        self.visits.create()
        self.abandoned.create()
        self._newest = None
        query = write_batches(events, self._update, checkpoint_dir, trigger_seconds)
        return Running(self.spark, visits=query)

    def read(self) -> DataFrame:
        """Return visits without a purchase that ended over 30 minutes before the latest event."""
        return _compute_net_changes(self.abandoned.read()).drop("change")

    def _update(self, events: DataFrame, batch: Batch) -> None:
        days, n_events, batch_max_time = _get_batch_scope(events)
        if not n_events or self.abandoned.has(batch):
            return
        prev_max_time = (
            self._newest_without(batch) if self._newest is None else self._newest
        )
        if not self.visits.has(batch):
            users = events.select("user_id")
            users = (
                broadcast(users) if n_events <= MAX_BROADCAST_ROWS else users.distinct()
            )
            existing = _compute_net_changes(
                _read_day_partitions(self.visits, days).join(users, "user_id", "semi")
            )
            retractions = existing.withColumn("change", -col("change"))
            self.visits.write(
                _compute_net_changes(
                    _extend_visits(existing, events).unionByName(retractions)
                ),
                batch=batch,
            )
        self._newest = max(prev_max_time, batch_max_time)
        self.abandoned.write(
            self._report(batch, prev_max_time, self._newest), batch=batch
        )
        self.visits.tidy(batch)
        self.abandoned.tidy(batch)

    def _report(self, batch: Batch, prev_max_time: int, max_time: int) -> DataFrame:
        """Return changes to already closed visits plus newly closed visits, without purchases."""
        prev_cutoff, cutoff = (
            micros - VISIT_GAP * MICROS_PER_SECOND
            for micros in (prev_max_time, max_time)
        )
        visit_end = unix_micros("visit_end")
        day_micros = DAY * MICROS_PER_SECOND
        days = {
            day
            for day in _list_day_partitions(self.visits)
            if prev_cutoff // day_micros <= day <= cutoff // day_micros
        }
        newly_closed = _read_day_partitions(
            self.visits, days | {_LONG_VISITS_PARTITION}
        ).filter(visit_end.between(prev_cutoff, cutoff - 1))
        changes = (
            self.visits.added_by(batch)
            .filter(visit_end < prev_cutoff)
            .unionByName(_compute_net_changes(newly_closed))
        )
        return changes.filter(col("purchases") == 0).drop("purchases")

    def _newest_without(self, batch: Batch) -> int:
        """Recover the maximum event time of the earlier batches. Runs once per query start."""
        reversals = self.visits.added_by(batch).withColumn("change", -col("change"))
        for day in sorted(_list_day_partitions(self.visits), reverse=True):
            days = {day, _LONG_VISITS_PARTITION}
            visits = _read_day_partitions(self.visits, days).unionByName(
                reversals.filter(_partition_day_expr().isin(*days))
            )
            any_on_day = bool_or(_partition_day_expr() == day)
            max_time, has_visits = (
                _compute_net_changes(visits)
                .agg(F.max(unix_micros("visit_end")), any_on_day)
                .first()
            )
            if has_visits:
                return max_time
        return _MIN_TIME_SENTINEL


def _partition_day_expr() -> Column:
    is_long = col("visit_end") > add_seconds("visit_start", DAY)
    return when(is_long, _LONG_VISITS_PARTITION).otherwise(
        time_bucket_index("visit_end", DAY)
    )


def _get_batch_scope(events: DataFrame) -> tuple[set[int], int, int]:
    """Return the partitions the events can affect, the event count and the maximum event time."""
    first_day = time_bucket_index(add_seconds("event_time", -VISIT_GAP), DAY)
    last_day = time_bucket_index(add_seconds("event_time", VISIT_GAP + DAY), DAY)
    day_ranges = events.groupBy(first_day, last_day).agg(
        F.count("*"), F.max(unix_micros("event_time"))
    )
    days = {_LONG_VISITS_PARTITION}
    n_events = 0
    max_time = _MIN_TIME_SENTINEL
    for start, end, count, range_max_time in day_ranges.collect():
        days.update(range(start, end + 1))
        n_events = n_events + count
        max_time = max(max_time, range_max_time)
    return days, n_events, max_time


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    visit_cols = changes.drop("change").columns
    return (
        changes.groupBy(*visit_cols)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _extend_visits(visits: DataFrame, events: DataFrame) -> DataFrame:
    existing = visits.withColumnsRenamed(
        {"visit_start": "first_event", "visit_end": "last_event"}
    )
    incoming = aggregate_by_slot(
        events,
        F.count("*").alias("n_events"),
        F.max("price").alias("max_price"),
        purchases(),
    )
    return (
        assign_visit_start(existing.drop("change").unionByName(incoming.drop("slot")))
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("last_event").alias("visit_end"),
            F.sum("n_events").alias("n_events"),
            F.max("max_price").alias("max_price"),
            F.sum("purchases").alias("purchases"),
            lit(1).alias("change"),
        )
    )


def _list_day_partitions(table: ChangeLogTable) -> set[int]:
    return set(map(int, table.partitions()))


def _read_day_partitions(table: ChangeLogTable, days: set[int]) -> DataFrame:
    return table.read(table.folders(set(map(str, days))))
