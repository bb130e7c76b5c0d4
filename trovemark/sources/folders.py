"""Read-only file system helpers that use the session's Hadoop configuration."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if ``path`` is a directory or does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def list_wildcard_matches(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, ...]]:
    """Glob ``pattern`` under ``folder`` and return the values captured by ``*`` for each match."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    paths = [status.getPath().toString() for status in fs.globStatus(glob_path) or []]
    regex = re.compile("/" + re.escape(pattern).replace(r"\*", "([^/]*)") + "$")
    return sorted(regex.search(path).groups() for path in paths)


def list_partition_values(
    spark: SparkSession, table: str, column: str, marker: str = ""
) -> list[str]:
    """List a table's ``column`` partition values, optionally only those containing ``marker``."""
    return [
        value
        for (value,) in list_wildcard_matches(
            spark, table, f"{column}=*/{marker}".rstrip("/")
        )
    ]
