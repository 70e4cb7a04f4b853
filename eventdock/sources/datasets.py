"""Readers for the six Parquet datasets in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.schema import (
    CATALOG_SCHEMA,
    RAW_SCHEMA,
    QUARANTINE_SCHEMA,
    STORED_SCHEMA,
)
from eventdock.sources.folder import count_row_groups

SCHEMAS = {
    "raw_events": f"row_id bigint, file_name string, landed_at timestamp, {RAW_SCHEMA}",
    "landing_files": "file_name string, landed_at timestamp, body string",
    "stored_events": STORED_SCHEMA,
    "rejected_events": QUARANTINE_SCHEMA,
    "batch_log": "log_name string, line_no bigint, line string",
    "products": CATALOG_SCHEMA,
}


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records awaiting ingestion, parsed into fields but not cleaned."""
    return _read(spark, data_dir, "raw_events")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived landing folder: one row per file, with its full text."""
    return _read(spark, data_dir, "landing_files")


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously loaded events: one row per event ID, with no nulls."""
    return _read(spark, data_dir, "stored_events")


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously quarantined events. The dataset has no key and contains duplicate rows."""
    return _read(spark, data_dir, "rejected_events")


def batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metrics logs of previous loads, one row per line, repartitioned for parsing."""
    return repartition_for_parallelism(_read(spark, data_dir, "batch_log"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog: one row per product, with its list price."""
    return _read(spark, data_dir, "products")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work if most cores would otherwise be idle.

    Parquet row groups cannot be split across tasks, so a single file with few row groups is
    repartitioned by ``keys`` (default: all columns). Any other input is returned without a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) != 1 or 2 * count_row_groups(spark, files[0]) >= parallelism:
        return df
    return df.repartition(parallelism, *(keys or df.columns))


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
