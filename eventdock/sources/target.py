"""The interface that a load requires of its target table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from eventdock.functions.measures import batch_latency
from eventdock.operators.quality import Rule


class Batch(NamedTuple):
    """Identifies a write by writer and sequence number, so that a target can detect replays."""

    writer: str
    number: int


class BatchStats(NamedTuple):
    """The number of events a batch stored, and their mean latency in whole seconds."""

    rows: int
    avg_latency_sec: float | None


class EventTarget(ABC):
    """A table of the twelve stored columns in which ``event_id`` is unique."""

    # Validation rules, beyond the defaults, that reject rows this target type cannot store.
    extra_rules: Sequence[Rule] = ()

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are never modified."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all stored events."""

    @abstractmethod
    def store(
        self, events: DataFrame, batch: Batch, new_to_writer: bool = False
    ) -> BatchStats:
        """Insert the events that are not already in the table, one row per id.

        Replaying a writer's latest batch completes it if needed and returns the full batch's stats.
        ``new_to_writer`` guarantees that none of the ids appeared in this writer's earlier batches.
        """

    def hand_over(self, writer: str, path: str) -> None:
        """Export the stored ids to a Parquet folder to seed a new writer's deduplication state.

        Writes nothing if the target is empty or supports cheap id lookups.
        """

    @abstractmethod
    def truncate(self) -> None:
        """Remove all rows and keep the table definition."""


def compute_batch_stats(events: DataFrame) -> BatchStats:
    """Count stored events and average their latency in one pass."""
    return BatchStats(*events.agg(count("*"), avg(batch_latency())).first())


def drain_batch(batch_df: DataFrame) -> None:
    """Consume and discard a micro-batch, because streaming state is saved as the batch is read."""
    batch_df.write.format("noop").mode("append").save()
