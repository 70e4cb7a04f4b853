"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventdock.session import is_local_mode
from eventdock.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventdock-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique folder path for a job run."""
    return f"{get_shared_folder(spark)}/eventdock/{job_name}-{uuid.uuid4().hex}"


class RunFolder(Folder):
    """A new folder owned by the current run. Files are only ever deleted inside run folders."""

    def __init__(self, spark: SparkSession, job_name: str):
        super().__init__(spark, new_run_folder(spark, job_name))

    def delete_superseded(self) -> None:
        """Delete the superseded and orphaned files of the tables in this run folder."""
        for entry in self._glob("*.aside/{retired,staged}"):
            if not self._fs.delete(entry.getPath(), True):
                raise OSError(f"Could not delete {entry.getPath()}")


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
