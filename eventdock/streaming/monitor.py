"""Monitor a running load: sample its progress and landing folder backlog, and raise alarms."""

import json
import logging
import math
import time
import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    timestamp_seconds,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from eventdock.schema import TRIGGER_SECONDS
from eventdock.sources.folder import Folder
from eventdock.sources.landing import list_landing
from eventdock.streaming.queries import Running

logger = logging.getLogger(__name__)

ALARMS = (
    "backlog_growing",
    "throughput_falling",
    "trigger_overrun",
    "quarantine_stalled",
)

# Throughput is falling when it drops below this fraction of its mean over the recent samples.
THROUGHPUT_DROP_RATIO = 0.5
RECENT_SAMPLES = 6

# The quarantine has stalled when files have waited this many triggers with no batch completing.
STALL_TRIGGERS = 3

_INPUT_OBSERVATION_NAME = "intake"
SAMPLE_SCHEMA = (
    "run_id string, sample_no bigint, sampled_at double, files_landed bigint, "
    "backlog_files bigint, batches bigint, records_read bigint, busy_sec double, "
    "longest_batch_sec double, quarantine_backlog_files bigint, quarantine_waiting_sec double, "
    "quarantine_active boolean"
)


def observe_input(df: DataFrame) -> DataFrame:
    """Make every query on ``df`` report its input record count, for :class:`InputMetrics`."""
    return df.observe(_INPUT_OBSERVATION_NAME, count("*").alias("records"))


class InputMetrics:
    """Counts the records that one query reads from a stream wrapped in :func:`observe_input`."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self.records = 0
        self._last_batch = -1

    def catch_up(self) -> list[float]:
        """Count the records of newly completed micro-batches and return their durations in seconds.

        Spark retains only the last hundred or so progress updates, so poll before they are evicted.
        """
        durations = []
        for progress in self.query.recentProgress:
            metrics = progress.observedMetrics.get(_INPUT_OBSERVATION_NAME)
            if metrics and metrics.records and progress.batchId > self._last_batch:
                self._last_batch = progress.batchId
                self.records += metrics.records
                durations.append(progress.batchDuration / 1000)
        return durations


class LoadMonitor:
    """Writes JSON Lines health samples for a landing folder load that uses :func:`observe_input`.

    A query's backlog is the listed files that its checkpoint doesn't show as committed.
    """

    def __init__(
        self,
        load: Running,
        input_dir: str,
        health_dir: str,
        trigger_seconds: float = TRIGGER_SECONDS,
    ):
        self._load = load
        self._trigger_seconds = trigger_seconds
        self._recent = deque(maxlen=RECENT_SAMPLES + 1)
        self._spark = load.spark
        self._input_dir = input_dir
        self._log = Folder(load.spark, health_dir)
        self._log.create()
        self._table = InputMetrics(load.queries["table"])
        self._files_landed = self._files_cleared = self._quarantine_files = 0
        self._quarantine_moved = time.time()
        self._run_id, self._samples = uuid.uuid4().hex, 0

    def watch(self, seconds: float = 0) -> bool:
        """Sample once per trigger and log any alarms, for ``seconds`` or until the load stops.

        Returns whether the load is still running.
        """
        deadline = time.monotonic() + (seconds or math.inf)
        is_running = True
        while is_running and (remaining := deadline - time.monotonic()) > 0:
            is_running = self._load.wait(min(self._trigger_seconds, remaining))
            self._recent.append(self.sample())
            health = evaluate_alarms(
                read_samples(self._spark, *self._recent), self._trigger_seconds
            )
            latest = health.filter(f"sample_no = {self._samples}").first()
            if alarms := [name for name in ALARMS if latest[name]]:
                logger.warning(
                    "%s with %d files waiting", ", ".join(alarms), latest.backlog_files
                )
        return is_running

    def note_cleared(self) -> None:
        """Keep the last sample's files in the landed total after they leave the landing folder.

        Later samples then list only the files that have landed since.
        """
        self._files_cleared = self._files_landed

    def sample(self) -> str:
        """Record the current backlog and progress since the last sample. Returns the file path."""
        prev_records = self._table.records
        durations = self._table.catch_up()
        n_listed, backlog, quarantine_backlog = (
            list_landing(self._spark, self._input_dir, **self._load.checkpoints)
            .agg(count("*"), count_if(~col("table")), count_if(~col("quarantine")))
            .first()
        )
        n_landed = self._files_landed = self._files_cleared + n_listed
        now = time.time()
        if (
            not quarantine_backlog
            or n_landed - quarantine_backlog != self._quarantine_files
        ):
            self._quarantine_files, self._quarantine_moved = (
                n_landed - quarantine_backlog,
                now,
            )
        self._samples += 1
        sample = {
            "run_id": self._run_id,
            "sample_no": self._samples,
            "sampled_at": now,
            "files_landed": n_landed,
            "backlog_files": backlog,
            "batches": len(durations),
            "records_read": self._table.records - prev_records,
            "busy_sec": sum(durations),
            "longest_batch_sec": max(durations, default=None),
            "quarantine_backlog_files": quarantine_backlog,
            "quarantine_waiting_sec": now - self._quarantine_moved,
            "quarantine_active": self._load.queries["quarantine"].isActive,
        }
        name = f"{self._run_id}.{self._samples:09d}.jsonl"
        self._log.publish_text(name, json.dumps(sample) + "\n")
        return f"{self._log.path}/{name}"


def read_samples(spark: SparkSession, *paths: str) -> DataFrame:
    """Read health samples from a monitor's output folder or from individual files."""
    return spark.read.schema(SAMPLE_SCHEMA).json(list(paths))


def evaluate_alarms(
    samples: DataFrame, trigger_seconds: float = TRIGGER_SECONDS
) -> DataFrame:
    """Evaluate the four alarms for each sample. A backlog is growing if it rose twice in a row."""
    run_window = Window.partitionBy("run_id").orderBy("sample_no")
    backlog, backlog_lag1, backlog_lag2 = (
        lag("backlog_files", offset).over(run_window) for offset in range(3)
    )
    throughput = try_divide("records_read", "busy_sec")
    avg_throughput = avg(throughput).over(run_window.rowsBetween(-RECENT_SAMPLES, -1))
    is_stalled = col("quarantine_waiting_sec") > STALL_TRIGGERS * trigger_seconds
    alarms = {
        "backlog_growing": (backlog > backlog_lag1) & (backlog_lag1 > backlog_lag2),
        "throughput_falling": throughput < THROUGHPUT_DROP_RATIO * avg_throughput,
        "trigger_overrun": col("longest_batch_sec") >= trigger_seconds,
        "quarantine_stalled": ~col("quarantine_active") | is_stalled,
    }
    return samples.select(
        "sample_no",
        timestamp_seconds("sampled_at").alias("sampled_at"),
        "files_landed",
        "backlog_files",
        "quarantine_backlog_files",
        "batches",
        "records_read",
        throughput.alias("rows_per_sec"),
        "longest_batch_sec",
        *(coalesce(alarms[name], lit(False)).alias(name) for name in ALARMS),
    )
