"""Utilities for starting streaming queries and managing several of them as one job."""

import time
import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventdock.session import defaulted, tune_for_small_files
from eventdock.sources.folder import Folder
from eventdock.sources.quarantine import SINK_METADATA_DIR
from eventdock.sources.target import Batch

# Special values of trigger_seconds, which is otherwise a positive interval.
TRIGGER_NO_DELAY = 0
TRIGGER_UNTIL_DRAINED = None

_POLL_SECONDS = 0.1
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Store state on executor disks rather than on the heap, and upload only the changelog on commit.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No query here emits rows when the watermark advances, and the next data batch evicts state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.pollingDelay": "50ms",
}

_POSIX_SETTINGS = {
    # On a POSIX file system, the default manager spawns several shell commands for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes a checksum alongside every local file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def get_writer_name(checkpoint: Folder) -> str:
    """Return the writer name that identifies a checkpoint's micro-batches.

    The name is stable across restarts and unique to each checkpoint, so the batch IDs of a new
    checkpoint are never mistaken for retries.
    """
    checkpoint.publish_text("writer", uuid.uuid4().hex)
    return checkpoint.read_text("writer")


def is_new_checkpoint(checkpoint: Folder) -> bool:
    """Return True if no query has been started with this checkpoint yet."""
    return not checkpoint.exists("metadata")


def write_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint_dir: str,
    trigger_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch.

    The handler must be idempotent, because the latest micro-batch may be retried.
    """
    checkpoint = Folder(stream_df.sparkSession, checkpoint_dir)
    writer_name = get_writer_name(checkpoint)
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: batch_handler(batch_df, Batch(writer_name, batch_id))
    )
    return _start_query(stream_df.sparkSession, writer, checkpoint, trigger_seconds)


def write_parquet(
    stream_df: DataFrame, path: str, checkpoint_dir: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    spark = stream_df.sparkSession
    checkpoint = Folder(spark, checkpoint_dir)
    if Folder(spark, path).last_name(f"{SINK_METADATA_DIR}/*") and is_new_checkpoint(
        checkpoint
    ):
        raise ValueError(
            f"{path} was written under another checkpoint. Spark would skip the batch numbers that "
            "it has already seen there, so a new checkpoint needs a new output folder."
        )
    if checkpoint.last_name("commits/[0-9]*") and not Folder(spark, path).exists(
        SINK_METADATA_DIR
    ):
        raise ValueError(
            f"{path} has lost its list of files, so it needs a new checkpoint"
        )
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(spark, writer, checkpoint, trigger_seconds)


class Running:
    """A group of named queries that succeed or fail together and are stopped on context exit.

    ``checkpoints`` holds the checkpoint folders of the queries whose progress can be monitored.
    """

    def __init__(self, spark: SparkSession, **queries: StreamingQuery):
        self.spark = spark
        self.queries = queries
        self.checkpoints: dict[str, str] = {}

    def __enter__(self) -> "Running":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.stop()
        if exc_value is None:
            self.raise_failure()

    def drain(self) -> None:
        """Block until every query has processed all available input."""
        with tune_for_small_files(self.spark):
            for query in self.queries.values():
                query.processAllAvailable()

    def wait(self, timeout_seconds: float = 0) -> bool:
        """Block until all queries terminate or the timeout expires. Return whether any is active.

        A timeout of 0 waits indefinitely. Any query failure is raised immediately.
        """
        deadline = time.monotonic() + (timeout_seconds or float("inf"))
        with tune_for_small_files(self.spark):
            while True:
                any_active = any(query.isActive for query in self.queries.values())
                self.raise_failure()
                if not any_active or time.monotonic() >= deadline:
                    return any_active
                time.sleep(_POLL_SECONDS)

    def raise_failure(self) -> None:
        """Raise the exception of a failed query, if there is one."""
        for query in self.queries.values():
            if error := query.exception():
                raise error

    def stop(self, grace_seconds: float = 300) -> None:
        """Stop each query after its current micro-batch, or when the grace period expires.

        An interrupted micro-batch produces no visible output and is retried on restart.
        """
        deadline = time.monotonic() + grace_seconds
        with ExitStack() as cleanup:
            for query in self.queries.values():
                cleanup.callback(query.stop)
            pending = {
                query: _get_last_progress_timestamp(query)
                for query in self.queries.values()
            }
            while pending and time.monotonic() < deadline:
                for query, initial_ts in list(pending.items()):
                    if (
                        not _is_processing_data(query)
                        or _get_last_progress_timestamp(query) != initial_ts
                    ):
                        query.stop()
                        del pending[query]
                if pending:
                    time.sleep(_POLL_SECONDS)


def _is_processing_data(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: Folder,
    trigger_seconds: float | None,
) -> StreamingQuery:
    if trigger_seconds is TRIGGER_UNTIL_DRAINED:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
    # The number of state partitions can't change once it is checkpointed. Default to one
    # partition per core unless the session sets it.
    num_cores = str(spark.sparkContext.defaultParallelism)
    settings = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
    if checkpoint.uri().startswith("file:"):
        settings |= _POSIX_SETTINGS
    with defaulted(spark, settings):
        return writer.start(checkpointLocation=checkpoint.path)
