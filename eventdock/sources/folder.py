"""Helpers for small control files on any Hadoop-compatible file system. Files are never deleted."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# File systems with atomic directory renames. Object stores rename by copying files one at a time.
_ATOMIC_SCHEMES = ("file", "hdfs", "viewfs")


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in the Parquet file at a percent-encoded URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(spark._jsc.hadoopConfiguration(), path)) as reader:
        return reader.getRowGroups().size()


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def create(self, name: str = ".") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or an entry in it, exists."""
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        """Return whether an entry is a folder."""
        return self._fs.isDirectory(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob, in sorted order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def matches(self, pattern: str) -> list[str]:
        """Like :meth:`names`, but return relative paths with the same depth as the glob."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the last result of :meth:`names`, if any, without fetching the others."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Encode ``text`` as UTF-8 and write it with :meth:`publish`."""
        return self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> bool:
        """Write a file atomically. If it already exists, leave it unchanged and return ``False``."""
        target = self._at(name)
        if self._fs.exists(target):
            return False
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        self._fs.mkdirs(target.getParent())
        if not self._fs.exists(target) and self._fs.rename(temp_path, target):
            return True
        if self._fs.exists(target):
            return False
        raise OSError(f"Could not publish {self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        target = self._at(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def moves_atomically(self) -> bool:
        """Return whether the file system supports atomic directory renames."""
        return self.uri().partition(":")[0] in _ATOMIC_SCHEMES

    def _at(self, name: str):
        return self._hadoop_path(self._root, f"./{name}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []
