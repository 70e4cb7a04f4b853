"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("eventdock")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed = {key: value for key, value in previous.items() if value != settings[key]}
    try:
        for key in changed:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in changed.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def defaulted(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like :func:`overridden`, but only for keys that are not already set on the session."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, unset):
        yield


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the number of tasks used to list or read many small files.

    By default Spark lists one path per task and reads at most 32 files per task. A streaming query
    re-reads both settings from the session that started it on every micro-batch.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # Files are packed into partitions largest first. An inflated open cost would give every
        # task the same number of files, skewing most of the records into the first task.
        "spark.sql.files.openCostInBytes": "8k",
    }
    return defaulted(spark, settings)
