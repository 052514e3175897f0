"""Path utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    count = 0 if statuses is None else len(statuses)
    return sorted(statuses[index].getPath().toString() for index in range(count))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path, without fetching the matches from the JVM."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
