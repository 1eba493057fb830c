"""Helpers for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing."""
    file_system, path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to signal completion."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)
