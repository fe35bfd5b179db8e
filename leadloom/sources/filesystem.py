"""File utilities for any filesystem accessible through the session's Hadoop configuration."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """File count and total size of a directory."""

    files: int
    bytes: int


def _get_java_class(spark: SparkSession, name: str):
    # Looking up the fully qualified name takes one JVM call instead of one per package.
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to fetch the listing in one call rather than several per entry.
    listing = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the number and total size of the files under `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_mounted_folder(spark: SparkSession, path: str) -> str | None:
    """Create a directory and return its local path, or None if it is accessible only through Hadoop clients."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    uri = fs.resolvePath(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def make_folder(spark: SparkSession, path: str, temporary: bool = False) -> str:
    """Create a new directory and return its qualified path. If `temporary`, delete it when the application exits."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    hadoop_path = fs.makeQualified(hadoop_path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()
