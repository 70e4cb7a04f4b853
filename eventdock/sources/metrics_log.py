"""Loader metrics log: one JSON line per micro-batch that stored rows."""

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_extract,
    size,
    when,
)

from eventdock.functions.logic import evaluate_once
from eventdock.functions.times import parse_iso_timestamp
from eventdock.sources.folder import Folder
from eventdock.sources.target import Batch, BatchStats

logger = logging.getLogger(__name__)

LINE_SCHEMA = (
    "batch_id: bigint, rows: bigint, batch_time_sec: double, rows_per_sec: double, "
    "avg_event_latency_sec: double, timestamp_utc: string"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOG_FILE_PATTERN = r"(.*)\.(\d+)\.jsonl"


class MetricsLog:
    """A log stored as one single-line file per writer and batch, making appends idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def append(self, batch: Batch, stats: BatchStats, duration_sec: float) -> None:
        """Log a micro-batch's row count, duration, throughput and latency."""
        line = json.dumps(
            {
                "batch_id": batch.number,
                "rows": stats.rows,
                "batch_time_sec": duration_sec,
                "rows_per_sec": stats.rows / duration_sec if duration_sec else None,
                "avg_event_latency_sec": stats.avg_latency_sec,
                "timestamp_utc": datetime.now(timezone.utc).isoformat(),
            }
        )
        if self._folder.publish_text(
            f"{batch.writer}.{batch.number:012d}.jsonl", line + "\n"
        ):
            logger.info("%s", line)

    def lines(self) -> DataFrame:
        """Read the log as ``log_name``, ``line_no`` and ``line``, with one log name per writer."""
        writer, batch_id = (
            regexp_extract("_metadata.file_name", _LOG_FILE_PATTERN, group)
            for group in (1, 2)
        )
        return self._spark.read.text(
            self._folder.path, pathGlobFilter="*.*.jsonl"
        ).select(
            writer.alias("log_name"),
            (batch_id.cast("bigint") + 1).alias("line_no"),
            col("value").alias("line"),
        )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines. Blank, truncated or malformed lines are kept with ``is_entry`` false."""
    # from_json ignores content after the first object. Wrap the line in an array with a sentinel
    # element so that trailing content either fails to parse or changes the array length.
    wrapped = concat(lit("["), "line", lit(",{}]"))
    objects = from_json(wrapped, f"array<struct<{LINE_SCHEMA}>>", _STRICT_JSON_OPTIONS)
    record = when(size("objects") == 2, get("objects", 0))
    parsed = (
        lines.select("log_name", "line_no", evaluate_once(objects=objects))
        .withColumn("members", record)
        .select("log_name", "line_no", "members.*")
        .withColumnRenamed("rows", "n_rows")
        .select("*", evaluate_once(logged_at=parse_iso_timestamp(col("timestamp_utc"))))
        .drop("timestamp_utc")
    )
    is_valid = (
        isnotnull("batch_id")
        & isnotnull("n_rows")
        & isnotnull("batch_time_sec")
        & isnotnull("logged_at")
    )
    metric_cols = [when(is_valid, col(name)).alias(name) for name in parsed.columns[2:]]
    return parsed.select(
        "log_name", "line_no", is_valid.alias("is_entry"), *metric_cols
    )


def entries(lines: DataFrame) -> DataFrame:
    """Parse log lines and return only the valid entries."""
    return parse_lines(lines).filter("is_entry").drop("is_entry")
