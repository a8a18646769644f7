"""Hadoop FileSystem helpers that work on any storage Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    modified_millis: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def build_glob_pattern(names: Iterable[object]) -> str:
    """Build a glob pattern that matches any of the given names."""
    return "{" + ",".join(map(str, names)) + "}"


def glob_entries(spark: SparkSession, pattern: str) -> list[Entry]:
    """List the files and directories that match a glob pattern, sorted by path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(
        Entry(item.getPath().toString(), item.isDirectory(), item.getModificationTime())
        for item in statuses
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Like ``glob_entries``, but returns only the paths, fetched from the JVM in bulk."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    if not paths:
        return []
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A randomly named temporary directory, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
