"""Replay archived rows or files as a stream, in their original arrival order.

The archive is partitioned into arrival-time ranges ("waves") and written unchanged by the
executors. Each wave is then moved into the watched folder as a unit, so it becomes one micro-batch
regardless of its file count. The stream lists that folder on every trigger, so CSV files are moved
out once they are loaded.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    format_string,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    regexp_count,
    unix_micros,
    when,
    xxhash64,
)

from eventdock.functions.times import epoch_micros
from eventdock.session import tune_for_small_files
from eventdock.sources.datasets import repartition_for_parallelism
from eventdock.sources.folder import Folder
from eventdock.sources.landing import stream_landing
from eventdock.sources.restored import as_archived, move_restored, restore_landing
from eventdock.streaming.queries import Running

MIN_WAVES = 3

# Approximate maximum rows per core in a wave, so that wave size doesn't grow with the archive.
ROWS_PER_CORE = 100_000
_FILES_PER_CORE = 4

# Listing and opening even a tiny file costs about as much as processing this many records.
MIN_FILE_WEIGHT = 25

# Number of subfolders per wave, so that as many tasks can move its files in parallel. Above 32,
# Spark would launch a file listing job on every trigger.
_NUM_SHARDS = 16


class Replay:
    """Replays waves staged under ``path`` by moving them to the folder :meth:`stream` watches."""

    def __init__(
        self, spark: SparkSession, path: str, read_stream: Callable[[str], DataFrame]
    ):
        self._folder = Folder(spark, path)
        self._folder.create("watched")
        self._watch = read_stream
        self.watched = f"{self._folder.path}/watched"
        wave_dirs = self._folder.names("waiting/wave=*")
        self.waiting = sorted(int(name.removeprefix("wave=")) for name in wave_dirs)

    def stream(self) -> DataFrame:
        """Return a new stream over the existing and future files in the watched folder."""
        return self._watch(self.watched)

    def land_next(self) -> None:
        """Move the earliest pending wave into the watched folder."""
        wave = self.waiting.pop(0)
        self._folder.move(f"waiting/wave={wave}", f"watched/{wave}")

    def clear(self) -> None:
        """Clean up before the next wave, once every query has processed the landed waves.

        This is a no-op for row replays, which have few files per wave.
        """

    def rewind(self) -> None:
        """Reset the landed waves to pending, for a stream with a new checkpoint."""
        for wave in self._folder.names("watched/*"):
            self._folder.move(f"watched/{wave}", f"waiting/wave={wave}")
            self.waiting = sorted([*self.waiting, int(wave)])

    def play(
        self, start_job: Callable[[DataFrame], Running], waves: int | None = None
    ) -> None:
        """Run ``start_job(stream)`` on all pending waves, or the next ``waves``, one at a time.

        Moves aren't atomic on an object store, so a running query could read a partial wave. In
        that case, the job is stopped after each wave and restarted from its checkpoint.
        """
        remaining = len(self.waiting[:waves])
        if remaining:
            self.land_next()
            remaining -= 1
        stream_df = self.stream()
        with tune_for_small_files(stream_df.sparkSession), start_job(stream_df) as job:
            job.drain()
            while remaining and self._folder.moves_atomically():
                self.clear()
                self.land_next()
                remaining -= 1
                job.drain()
        for _ in range(remaining):
            self.clear()
            self.play(start_job, waves=1)


class FileReplay(Replay):
    """A replay of many small files that moves loaded waves out of the watched folder."""

    def __init__(
        self, spark: SparkSession, path: str, read_stream: Callable[[str], DataFrame]
    ):
        super().__init__(spark, path, read_stream)
        self._spark = spark
        self._cleared: list[str] = []

    def clear(self) -> None:
        """Move the landed files to ``loaded``, so that a trigger lists at most one wave's files."""
        for wave in self._folder.names("watched/*"):
            if wave not in self._cleared:
                move_restored(
                    self._spark, self._folder, f"watched/{wave}", f"loaded/{wave}"
                )
                self._cleared.append(wave)

    def rewind(self) -> None:
        """Reset the landed waves to pending, including those moved to ``loaded``."""
        while self._cleared:
            wave = self._cleared.pop()
            move_restored(
                self._spark, self._folder, f"loaded/{wave}", f"watched/{wave}"
            )
        super().rewind()


def compute_wave_boundaries(
    df: DataFrame,
    arrival: str = "landed_at",
    min_waves: int = MIN_WAVES,
    weight: int = 1,
) -> list[int]:
    """Return epoch microsecond boundaries that split ``df`` into waves of similar, bounded size.

    Each row counts as ``weight`` records.
    """
    wave_size = ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    num_waves = max(min_waves, ceil(weight * df.count() / wave_size))
    if num_waves < 2:
        return []
    percentiles = [wave / num_waves for wave in range(1, num_waves)]
    (boundaries,) = df.agg(
        percentile_approx(unix_micros(arrival), percentiles, 100 * num_waves)
    ).first()
    return boundaries or []


def replay_rows(
    df: DataFrame,
    path: str,
    arrival: str = "landed_at",
    cuts: Sequence[int] | None = None,
) -> Replay:
    """Replay a table as a stream of Parquet files.

    Wave ``n`` starts at the ``n``-th boundary in ``cuts``.
    """
    spark = df.sparkSession
    waves_df = repartition_for_parallelism(df).withColumn(
        "wave", _wave_index_expr(df, arrival, cuts)
    )
    # Cap the file size. Otherwise, if the archive is sorted by arrival time, a wave would be a
    # single row group read by one core.
    writer = waves_df.write.option(
        "maxRecordsPerFile", ceil(ROWS_PER_CORE / _FILES_PER_CORE)
    )
    writer.partitionBy("wave").parquet(f"{path}/waiting")

    def read_stream(folder: str) -> DataFrame:
        return spark.readStream.schema(df.schema).parquet(
            folder, recursiveFileLookup=True
        )

    return Replay(spark, path, read_stream)


def replay_split_at(
    feed_df: DataFrame, path: str, split_time: datetime
) -> tuple[Replay, int]:
    """Return a replay with a wave boundary at ``split_time``, and the number of waves before it."""
    split_micros = epoch_micros(split_time)
    is_before_split = unix_micros("landed_at") < split_micros
    boundaries_before = compute_wave_boundaries(
        feed_df.filter(is_before_split), min_waves=2
    )
    boundaries = [
        *boundaries_before,
        split_micros,
        *compute_wave_boundaries(feed_df.filter(~is_before_split), min_waves=1),
    ]
    replay = replay_rows(feed_df, path, cuts=boundaries)
    return replay, sum(wave <= len(boundaries_before) for wave in replay.waiting)


def replay_files(files_df: DataFrame, path: str, min_waves: int = MIN_WAVES) -> Replay:
    """Replay an archived landing folder as its original CSV files."""
    spark = files_df.sparkSession
    line_count = regexp_count("body", lit(r"[\r\n]+"))
    mean_lines, max_file_bytes = files_df.agg(
        avg(line_count), F.max(octet_length("body"))
    ).first()
    weight = max(ceil(mean_lines or 0), MIN_FILE_WEIGHT)
    boundaries = compute_wave_boundaries(files_df, min_waves=min_waves, weight=weight)
    shard = pmod(xxhash64("file_name"), lit(_NUM_SHARDS))
    subfolder = format_string(
        "wave=%d/%d", _wave_index_expr(files_df, "landed_at", boundaries), shard
    )
    restore_landing(files_df, f"{path}/waiting", subfolder)

    def read_stream(folder: str) -> DataFrame:
        return as_archived(stream_landing(spark, folder, largest_file=max_file_bytes))

    return FileReplay(spark, path, read_stream)


def _wave_index_expr(df: DataFrame, arrival: str, cuts: Sequence[int] | None) -> Column:
    """Build a binary search expression counting the boundaries at or before a row's arrival."""
    boundaries = sorted(compute_wave_boundaries(df, arrival) if cuts is None else cuts)

    def build_search_expr(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_upper_half = unix_micros(arrival) >= boundaries[mid]
        return when(in_upper_half, build_search_expr(mid + 1, high)).otherwise(
            build_search_expr(low, mid)
        )

    return build_search_expr(0, len(boundaries))
