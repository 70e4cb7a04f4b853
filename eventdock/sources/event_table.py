"""The Parquet event table, partitioned by UTC event date and sorted by user."""

import time
import uuid
from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventdock.functions.times import utc_date
from eventdock.operators.dedup import filter_new_events
from eventdock.schema import STORED_COLUMNS, STORED_SCHEMA
from eventdock.session import defaulted
from eventdock.sources.parquet_table import ParquetTable
from eventdock.sources.swaps import Move
from eventdock.sources.target import (
    Batch,
    EventTarget,
    BatchStats,
    compute_batch_stats,
    drain_batch,
)
from eventdock.workspace import cached

# Most rows in a micro-batch share one date, so by default one task would write while the rest idle.
_BATCH_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


class EventTable(ParquetTable, EventTarget):
    """A load target that only requires a folder and can be queried with plain SQL.

    The last writer passed to :meth:`hand_over` is the table's *owner*. Event IDs added later by
    other writers are tracked separately, so the owner can deduplicate without rescanning the table.
    """

    LEVEL = "event_date"

    def __init__(self, spark: SparkSession, path: str):
        sort_columns = ["user_id", "event_time"]
        super().__init__(
            spark, path, STORED_SCHEMA, utc_date("event_time"), sort_columns
        )

    @classmethod
    def holding(cls, events: DataFrame, path: str) -> "EventTable":
        """Create a table and insert ``events``, which must be unique by event ID."""
        table = cls(events.sparkSession, path)
        table.create()
        table.insert_new(events)
        return table

    def read_dates(self, start: date, end: date) -> DataFrame:
        """Read events in an inclusive UTC date range, listing only those partitions' files."""
        dates = {
            str(start + timedelta(days=offset))
            for offset in range((end - start).days + 1)
        }
        return self.read(self.folders(dates))

    def read_users(self, user_ids: Collection[int]) -> DataFrame:
        """Read events for a few users, using the sorted files' statistics to skip other pages."""
        return self.read().filter(col("user_id").isin(*user_ids))

    def insert_new(
        self, events: DataFrame, batch: Batch | None = None, new_to_writer: bool = False
    ) -> DataFrame:
        """Insert the events (unique by ID) not already in the table and return the written rows.

        If ``new_to_writer`` is set and the batch comes from the owner, IDs are checked only against
        those added by other writers, so the cost of a micro-batch is independent of table size.
        """
        if batch and self.has(batch):
            drain_batch(events)
            return self.added_by(batch)
        if batch and new_to_writer and batch.writer == self._keeper():
            existing = self._ids_of_others(batch.writer)
        else:
            existing = self.read() if self.partitions() else None
        if existing is None:
            return self._append(events, batch)
        with cached(events):
            return self._append(
                filter_new_events(events, existing, events.count()), batch
            )

    def store(
        self, events: DataFrame, batch: Batch, new_to_writer: bool = False
    ) -> BatchStats:
        """Insert a micro-batch and compute its statistics from the written files."""
        with defaulted(events.sparkSession, _BATCH_SETTINGS):
            return compute_batch_stats(self.insert_new(events, batch, new_to_writer))

    def hand_over(self, writer: str, path: str) -> None:
        """Register ``writer`` as the owner and export the existing event IDs to ``path``."""
        self.swaps.aside.publish_text(f"notes/keepers/{time.time_ns()}.{writer}", "")
        if not (stored := self.read()).isEmpty():
            stored.select("event_id").write.mode("append").parquet(path)

    def _append(self, events: DataFrame, batch: Batch | None) -> DataFrame:
        return self.read(self.write(events.select(*STORED_COLUMNS), batch=batch))

    def _keeper(self) -> str | None:
        latest_marker = self.swaps.aside.last_name("notes/keepers/*")
        return latest_marker and latest_marker.partition(".")[2]

    def _ids_of_others(self, owner: str) -> DataFrame | None:
        metadata_dir = self.swaps.aside
        ids_path = f"notes/ids/{owner}"
        if not metadata_dir.exists(ids_path):
            return None
        reader = self.spark.read.schema("event_id string")
        return reader.parquet(
            f"{metadata_dir.path}/{ids_path}", recursiveFileLookup=True
        )

    def _announce(
        self, added: Sequence[str], replaced: Sequence[str], batch: Batch | None
    ) -> list[Move]:
        owner, dir_name = self._keeper(), uuid.uuid4().hex
        if not added or owner in (None, batch and batch.writer):
            return []
        ids = filter_new_events(
            self._read_staged(added).select("event_id"), self.read(replaced)
        )
        ids.write.parquet(f"{self.swaps.aside.path}/staged/{dir_name}")
        return [(f"staged/{dir_name}", f"notes/ids/{owner}/{dir_name}")]
