"""Partitioned Parquet tables that any reader can query and that recover from failed writes.

::

    <table>/<level>=<value>/write=<id>/*.parquet

The table folder contains only current rows. New rows are staged outside it, then a
:mod:`swap <eventdock.sources.swaps>` moves them in and moves the replaced rows out. Only one job
may modify a table at a time, and a query that overlaps a rewrite must be retried.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventdock.session import tune_for_small_files, overridden
from eventdock.sources.folder import Folder
from eventdock.sources.swaps import Move, SwapManager
from eventdock.sources.target import Batch
from eventdock.workspace import cached

WRITE_SETTINGS = {
    # The default timestamp encoding has no statistics, so time filters could not skip any data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rebalancing requires adaptive query execution, which is disabled in stateful streams.
    "spark.sql.adaptive.enabled": "true",
    # Even a tiny partition gets its own file, so small writes can use all cores without extra files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

# Holds an empty Parquet file so that readers can infer the schema of an empty table.
DEFINITION_DIR = "write=definition"

_SCHEMA_FILE = "schema.txt"


class ConcurrentModificationError(RuntimeError):
    """Another job modified the rows that a write was based on. The write is safe to retry."""


class ParquetTable:
    """A table partitioned by ``partition_by`` and sorted by ``sort_by`` within files.

    Partition values are dates or integers, so there are few enough to list.
    """

    # The partition column name, and a placeholder value of its type.
    LEVEL, ANY_VALUE = "part", "1970-01-01"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = tuple(sort_by)
        self.swaps = SwapManager(spark, path)
        self._folder = Folder(spark, path)
        self._is_checked = False

    def create(self) -> None:
        """Create the table and its parent folders if it does not exist."""
        if not self.swaps.aside.exists(_SCHEMA_FILE):
            empty_table = to_arrow_schema(StructType.fromDDL(self.schema)).empty_table()
            buffer = pa.BufferOutputStream()
            pq.write_table(empty_table, buffer, store_decimal_as_integer=True)
            name = f"{self.LEVEL}={self.ANY_VALUE}/{DEFINITION_DIR}/empty.parquet"
            self._folder.publish(name, buffer.getvalue().to_pybytes())
            self.swaps.aside.publish_text(_SCHEMA_FILE, self.schema)
        self._open()

    def truncate(self) -> None:
        """Remove all rows and clear the batch commit markers."""
        moves = list(map(self.swaps.retiring, self.folders()))
        if self.swaps.aside.exists("notes"):
            moves.append(("notes", f"retired/notes-{uuid.uuid4().hex}"))
        self.swaps.apply(moves)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current data folders, optionally only those of the given partitions."""
        self._open()
        values = ["*"] if partitions is None else partitions
        patterns = (f"{self.LEVEL}={value}/write=*" for value in values)
        names = (name for pattern in patterns for name in self._folder.matches(pattern))
        return sorted(name for name in names if not name.endswith(DEFINITION_DIR))

    def partitions(self) -> list[str]:
        """List the partition values that have, or once had, rows."""
        self._open()
        values = map(partition_of, self._folder.names(f"{self.LEVEL}=*"))
        return [
            value
            for value in values
            if value != self.ANY_VALUE or self.folders([value])
        ]

    def retired_folders(self) -> list[str]:
        """List the data folders that were removed from the table but not yet deleted."""
        names = self.swaps.aside.matches(f"retired/{self.LEVEL}=*/*")
        return [name.removeprefix("retired/") for name in names]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.select(self.partition_by.cast("string")).distinct()
        return {value for (value,) in partitions_df.collect()}

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given folders. The result excludes later appends."""
        if folders is None:
            self._open()
            return self._read([self.path])
        try:
            return self._read([f"{self.path}/{name}" for name in folders])
        except AnalysisException:
            self._require(folders)
            raise

    def has(self, batch: Batch) -> bool:
        """Return whether a batch has already been committed."""
        return self.swaps.noted(_get_batch_marker_path(batch)) is not None

    def added_by(self, batch: Batch) -> DataFrame:
        """Return the rows that a batch added, even if they have since been rewritten."""
        prefix = self.swaps.in_place("")
        sidecar = self.swaps.aside
        targets = [
            target
            for _, target in self.swaps.noted(_get_batch_marker_path(batch)) or ()
        ]
        names = [
            target.removeprefix(prefix)
            for target in targets
            if target.startswith(prefix)
        ]
        paths = (path for name in names for path in self.swaps.retiring(name))
        return self._read(
            [f"{sidecar.path}/{path}" for path in paths if sidecar.exists(path)]
        )

    def write(
        self,
        df: DataFrame,
        replacing: Sequence[str] = (),
        batch: Batch | None = None,
        split_by: str | None = None,
    ) -> list[str]:
        """Write ``df`` in place of the folders in ``replacing``, and return the new folders."""
        new_folders = self.stage(self.arranged(df, split_by))
        self.commit(
            new_folders, replacing, batch, self._announce(new_folders, replacing, batch)
        )
        return new_folders

    def rewrite(self, df: DataFrame, replacing: Sequence[str]) -> None:
        """Replace the folders in ``replacing`` with ``df``, which has some or all of their rows."""
        if replacing:
            self.commit(self.stage(self.arranged(df)), replacing)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing rows, changes)``, once per batch.

        Other partitions are neither read nor written.
        """
        with cached(changes):
            # Evaluate even a replayed batch, because streaming state is saved as the batch is read.
            affected_folders = self.folders(self.partitions_of(changes))
            if not self.has(batch):
                self.write(
                    merge_fn(self.read(affected_folders), changes),
                    affected_folders,
                    batch,
                )

    def arranged(self, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Add the ``part`` column and rebalance so that a small partition becomes one file.

        A large partition uses as many tasks as it needs. ``split_by`` names a column to rename to
        ``split`` and use as an additional rebalance key.
        """
        keyed_df = df.withColumn("part", self.partition_by)
        with overridden(df.sparkSession, WRITE_SETTINGS):
            if split_by:
                return keyed_df.withColumnRenamed(split_by, "split").hint(
                    "rebalance", "part", "split"
                )
            return keyed_df.hint("rebalance", "part")

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to staging, partitioned by ``part``, and return the destination folders.

        Rows with different values in the optional integer column ``split`` never share a file.
        """
        # The prefix stops partition type inference from parsing the id as a number.
        write_id = f"0-{uuid.uuid4().hex[:16]}"
        sidecar = self.swaps.aside
        partition_cols = [name for name in ("part", "split") if name in df.columns]
        with overridden(df.sparkSession, WRITE_SETTINGS):
            sorted_df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
            sorted_df.write.partitionBy(*partition_cols).parquet(
                f"{sidecar.path}/staged/{write_id}"
            )
        folders = []
        for name in sidecar.matches(
            "/".join(["staged", write_id, *(f"{col}=*" for col in partition_cols)])
        ):
            part, *split = (
                segment.partition("=")[2] for segment in name.split("/")[2:]
            )
            folders.append(f"{self.LEVEL}={part}/write={'.'.join([write_id, *split])}")
        return folders

    def commit(
        self,
        new_folders: Sequence[str],
        replacing: Sequence[str] = (),
        batch: Batch | None = None,
        extra_moves: Sequence[Move] = (),
    ) -> None:
        """Swap staged folders into the table, applying ``extra_moves`` in the same commit."""
        self._require(replacing)
        publish_moves = [
            (_get_staging_path(name), self.swaps.in_place(name)) for name in new_folders
        ]
        if moves := [
            *map(self.swaps.retiring, replacing),
            *publish_moves,
            *extra_moves,
        ]:
            self.swaps.apply(moves, batch and _get_batch_marker_path(batch))

    def _announce(
        self, new_folders: Sequence[str], replacing: Sequence[str], batch: Batch | None
    ) -> list[Move]:
        """Return any extra moves that must be committed together with new rows."""
        return []

    def _require(self, folders: Sequence[str]) -> None:
        if not set(folders) <= set(self.folders({*map(partition_of, folders)})):
            raise ConcurrentModificationError(
                f"Another job has rewritten part of {self.path}"
            )

    def _read_staged(self, folders: Sequence[str]) -> DataFrame:
        return self._read(
            [f"{self.swaps.aside.path}/{_get_staging_path(name)}" for name in folders]
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_struct = lit(None).cast(f"struct<{self.schema}>")
            return self.spark.range(0).select(null_struct.alias("row")).select("row.*")
        with tune_for_small_files(self.spark):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def _open(self) -> None:
        if not self._is_checked:
            if not self.swaps.aside.exists(_SCHEMA_FILE):
                raise FileNotFoundError(f"No table has been created at {self.path}")
            if (
                stored_schema := self.swaps.aside.read_text(_SCHEMA_FILE)
            ) != self.schema:
                raise ValueError(
                    f"The table at {self.path} has other columns: {stored_schema}"
                )
            self._is_checked = True
        self.swaps.finish()


class ChangeLogTable(ParquetTable):
    """An append-only change log whose rows ``fold`` aggregates into the current state.

    One job compacts the log every ``FAN_IN`` batches, so reads open few files.
    """

    ANY_VALUE = "0"
    FAN_IN = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column,
        sort_by: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, partition_by, sort_by)
        self.fold = fold

    def tidy(self, batch: Batch) -> None:
        """Compact all partitions that have multiple folders, once every ``FAN_IN`` batches."""
        if (batch.number + 1) % self.FAN_IN:
            return
        folders = self.folders()
        folder_counts = Counter(map(partition_of, folders))
        folders_to_compact = [
            name for name in folders if folder_counts[partition_of(name)] > 1
        ]
        self.rewrite(self.fold(self.read(folders_to_compact)), folders_to_compact)


def partition_of(folder: str) -> str:
    """Extract the partition value from a data folder's relative path."""
    return folder.partition("/")[0].partition("=")[2]


def _get_staging_path(folder: str) -> str:
    write_id, _, split = folder.rpartition("=")[2].partition(".")
    return f"staged/{write_id}/part={partition_of(folder)}" + (
        split and f"/split={split}"
    )


def _get_batch_marker_path(batch: Batch) -> str:
    return f"batches/{batch.writer}/{batch.number:012d}"
