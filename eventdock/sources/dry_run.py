"""A dry-run database table that records SQL statements for review instead of executing them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros, when

from eventdock.functions.times import EPOCH
from eventdock.sources.database import COLUMNS, DatabaseSettings, DatabaseTable
from eventdock.sources.target import BatchStats
from eventdock.workspace import new_run_folder, written

_EPOCH = EPOCH.replace(tzinfo=None)
_TICK = timedelta(microseconds=1)

_LOG_SCHEMA = pa.schema(
    {"phase": pa.string(), "statement": pa.string(), "n_rows": pa.int64()}
)


class DryRunTable(DatabaseTable):
    """Runs the :class:`DatabaseTable` logic against a simulated, initially empty database."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        super().__init__(spark, settings)
        self.phase = "setup"
        self._log: list[tuple[str, str, int | None]] = []
        self._events: DataFrame | None = None
        self._answers: dict[datetime, datetime | None] = {}
        self._asked: set[datetime] = set()

    def plan_read(self) -> None:
        """Record the queries of a partitioned read and the row count each would return."""
        self.execute(self._probe())
        for predicate, (n_rows, _) in zip(self.ranges(), self._summarise(self._cuts())):
            self.execute(f"SELECT {COLUMNS} FROM {self.name} WHERE {predicate}", n_rows)

    def statements(self) -> DataFrame:
        """Return the log as ``step``, ``phase``, ``statement`` and ``n_rows`` (written or read)."""
        log = pa.Table.from_pylist(
            [dict(zip(_LOG_SCHEMA.names, entry)) for entry in self._log], _LOG_SCHEMA
        )
        steps = pa.array(range(1, len(log) + 1), pa.int64())
        return self.spark.createDataFrame(log.add_column(0, "step", steps))

    @contextmanager
    def transaction(self) -> Iterator["DryRunTable"]:
        """Yield this table as a stub connection."""
        yield self

    def execute(self, sql: str, n_rows: int | None = None) -> None:
        """Record a statement without executing it."""
        self._log.append((self.phase, sql, n_rows))

    def has_schema(self, schema: str) -> bool:
        """Return ``False``, since a new database has no schemas."""
        return False

    def has_table(self, schema: str, table: str) -> bool:
        """Return ``False``, since a new database has no tables."""
        return False

    def _append(self, df: DataFrame, table: str, n_rows: int) -> int:
        events = df.select("event_id", unix_micros("event_time").alias("micros"))
        if self._events is not None:
            events = self._events.unionByName(
                events.join(self._events, "event_id", "anti")
            )
        self._events = written(events, new_run_folder(self.spark, "dry_run"))
        self._answers, self._asked = {}, set()

        columns = '", "'.join(df.columns)
        placeholders = ", ".join("?" * len(df.columns))
        self.execute(
            f'INSERT INTO {table} ("{columns}") VALUES ({placeholders})', n_rows
        )
        self.execute(f"SELECT COUNT(*) FROM {table}")
        return n_rows

    def _insert_share(
        self, staging_table: str, shard: int, stats: BatchStats
    ) -> BatchStats:
        self.execute(
            self._for_share(self.dialect.insert_missing, staging_table, shard),
            stats.rows,
        )
        return stats

    def _cuts(self) -> list[datetime]:
        """Rerun the partition boundary search until all of its timestamp lookups are resolved.

        Each pass resolves its pending lookups in one aggregation, avoiding a scan per lookup.
        """
        while True:
            boundaries = super()._cuts()
            if not (pending := sorted(self._asked - self._answers.keys())):
                return boundaries
            min_times = [
                min_ts for _, min_ts in self._summarise([ts + _TICK for ts in pending])
            ]
            for i, ts in enumerate(pending, 1):
                self._answers[ts] = next(filter(None, min_times[i:]), None)

    def _first_time_after(
        self, connection: "DryRunTable", timestamp: datetime
    ) -> datetime | None:
        self._asked.add(timestamp)
        return self._answers.get(timestamp)

    def _summarise(
        self, boundaries: Sequence[datetime]
    ) -> list[tuple[int, datetime | None]]:
        """Return the row count and earliest event time (before year 10000) of each range."""
        range_stats = [(0, None)] * (len(boundaries) + 1)
        if self._events is not None:
            index = expr(
                _build_range_index_sql(list(map(_to_epoch_micros, boundaries)))
            ).alias("number")
            min_ts = F.min(
                when(col("micros") <= _to_epoch_micros(datetime.max), col("micros"))
            )
            indexed = self._events.select(index, "micros")
            for i, n_rows, micros in (
                indexed.groupBy("number").agg(count("*"), min_ts).collect()
            ):
                range_stats[i] = n_rows, (
                    None if micros is None else _EPOCH + micros * _TICK
                )
        return range_stats


def _to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // _TICK


def _build_range_index_sql(boundaries: Sequence[int], offset: int = 0) -> str:
    """Build a SQL binary search over sorted ``boundaries`` for the range index of ``micros``."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_sql = _build_range_index_sql(boundaries[:mid], offset)
    right_sql = _build_range_index_sql(boundaries[mid + 1 :], offset + mid + 1)
    return f"if(micros < {boundaries[mid]}L, {left_sql}, {right_sql})"
