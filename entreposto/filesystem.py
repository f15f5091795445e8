"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    files: int
    size: int


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        return self._system.exists(self._path(self / name))

    def measure(self, name: str) -> ContentSummary:
        """Return the recursive file count and total size in bytes of ``name``."""
        summary = self._system.getContentSummary(self._path(self / name))
        return ContentSummary(summary.getFileCount(), summary.getLength())

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, sorted and relative to this directory."""
        statuses = self._system.globStatus(self._path(self / pattern)) or []
        paths = (status.getPath().toString() for status in statuses)
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def touch(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._path(self / name), False).close()

    def make(self, name: str) -> None:
        """Create a subdirectory, failing if it already exists."""
        if self.contains(name):
            raise FileExistsError(self / name)
        self._system.mkdirs(self._path(self / name))

    def make_for_application(self, name: str) -> str:
        """Create a new subdirectory that is removed when this Spark application exits."""
        self.make(name)
        self._system.deleteOnExit(self._path(self / name))
        return self / name

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a new subdirectory that is removed at the end of the ``with`` block."""
        self.make(name)
        try:
            yield self / name
        finally:
            self._system.delete(self._path(self / name), True)
