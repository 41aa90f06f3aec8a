"""Path and directory utilities backed by the Spark session's Hadoop ``FileSystem``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it is missing and return its absolute URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return absolute_uri(spark, path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, for use in any Spark session."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute URI that PyArrow can open from a Spark task."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub("^s3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString())


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in a directory that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries."""
    return sorted(path.rpartition("/")[2] for path in matches(spark, folder, "*"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or ()
