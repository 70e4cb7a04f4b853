"""The quarantine: a Parquet folder of rejected rows, each with the rule that it failed."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from eventdock.operators.cleaning import add_ingest_time
from eventdock.operators.quality import rejected_rows
from eventdock.schema import QUARANTINE_SCHEMA
from eventdock.sources.folder import Folder
from eventdock.sources.swaps import SwapManager

# A streaming file sink logs its output files here, and readers ignore any files not in the log.
SINK_METADATA_DIR = "_spark_metadata"


def append_rejected(
    labelled_df: DataFrame, path: str, ingest_time: Column | None = None
) -> None:
    """Append a batch job's rejected rows to the quarantine, with their ingest time.

    Rows quarantined by an earlier run are skipped. The folder must not be a streaming sink.
    """
    spark = labelled_df.sparkSession
    folder = Folder(spark, path)
    if folder.exists(SINK_METADATA_DIR):
        raise ValueError(
            f"{path} belongs to a stream, and its readers would not see added rows"
        )
    rejected_df = rejected_rows(labelled_df)
    if folder.exists():
        rejected_df = rejected_df.exceptAll(
            spark.read.schema(rejected_df.schema).parquet(path)
        )
    add_ingest_time(rejected_df, ingest_time).write.mode("append").parquet(path)


def read_quarantine(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read a quarantine, even an empty one.

    Loads retain every source column. Pass ``extra_columns`` as DDL, such as ``"file_name string"``
    or ``"raw_price string"``, to include them before the thirteen standard columns.
    """
    return spark.read.schema(", ".join([*extra_columns, QUARANTINE_SCHEMA])).parquet(
        path
    )


def prune_quarantine(
    spark: SparkSession, path: str, filter_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite a quarantine with the rows that ``filter_fn`` retains, unless it retains them all.

    The rewrite turns a streaming sink into a plain folder, so stop the load first and restart it
    with fresh state afterwards.
    """
    folder = Folder(spark, path)
    swaps = SwapManager(spark, path)
    write_id = uuid.uuid4().hex
    swaps.finish()
    if not (files := folder.names("*.parquet")):
        return
    df = spark.read.parquet(path, mergeSchema=True)
    if (retained_df := filter_fn(df)).count() == df.count():
        return
    retained_df.write.parquet(f"{swaps.aside.path}/staged/{write_id}")
    old_entries = [*folder.names(f"{SINK_METADATA_DIR}*"), *files]
    staged_files = swaps.aside.names(f"staged/{write_id}/*.parquet")
    swaps.apply(
        [(swaps.in_place(name), f"retired/{write_id}/{name}") for name in old_entries]
        + [(f"staged/{write_id}/{name}", swaps.in_place(name)) for name in staged_files]
    )
