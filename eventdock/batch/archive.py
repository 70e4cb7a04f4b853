"""Keep the event table small by moving old events to an archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventdock.functions.times import timestamp_literal
from eventdock.operators.combining import union_by_name
from eventdock.operators.dedup import filter_new_events
from eventdock.sources.event_table import EventTable
from eventdock.sources.parquet_table import partition_of
from eventdock.sources.target import Batch, EventTarget, BatchStats, compute_batch_stats
from eventdock.workspace import cached


class ArchivedTable(EventTarget):
    """A table and its archive as one target. Events before ``cutoff`` belong in the archive."""

    def __init__(self, table: EventTable, archive: EventTable, cutoff: datetime):
        self.table, self.archive = table, archive
        self._is_old = col("event_time") < timestamp_literal(cutoff)
        self._last_date = str(cutoff.astimezone(timezone.utc).date())

    def create(self) -> None:
        """Create the table and the archive if they do not exist."""
        self.table.create()
        self.archive.create()

    def truncate(self) -> None:
        """Truncate the table and the archive."""
        self.table.truncate()
        self.archive.truncate()

    def read(self) -> DataFrame:
        """Return the union of the table and the archive."""
        return union_by_name(self.table.read(), self.archive.read())

    def move_old(self) -> DataFrame:
        """Move events before the cutoff to the archive and return the newly archived rows.

        Events are deleted only after they are archived, and the archive skips existing ids, so an
        interrupted move is safe to retry. Partitions after the cutoff date are not scanned.
        """
        partition_dirs = [
            name
            for name in self.table.folders()
            if partition_of(name) <= self._last_date
        ]
        old_df = self.table.read(partition_dirs).filter(self._is_old)
        affected_dirs = self.table.folders(self.table.partitions_of(old_df))
        if not affected_dirs:
            return self.archive.read([])
        archived_df = self.archive.insert_new(old_df)
        self.table.rewrite(
            self.table.read(affected_dirs).filter(~self._is_old), affected_dirs
        )
        return archived_df

    def insert_new(self, events: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Insert and return events whose ids are in neither table, routing each by event time."""
        routes = (self.table, self.archive, ~self._is_old), (
            self.archive,
            self.table,
            self._is_old,
        )
        with cached(events):
            n_events = events.count()
            return union_by_name(
                *(
                    target.insert_new(
                        filter_new_events(
                            events.filter(condition), other.read(), n_events
                        ),
                        batch,
                    )
                    for target, other, condition in routes
                )
            )

    def store(
        self, events: DataFrame, batch: Batch, new_to_writer: bool = False
    ) -> BatchStats:
        """Insert a micro-batch, deduplicating against the ids in both tables."""
        return compute_batch_stats(self.insert_new(events, batch))
