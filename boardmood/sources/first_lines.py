"""Read the first line of every file in a directory on the executors, without scanning whole files."""

from pyspark.sql import Column, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)

# These settings stop Spark from splitting a file or packing several files into one task.
_ONE_FILE_PER_TASK_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
)
_MAX_PARTITION_NUM_KEY = "spark.sql.files.maxPartitionNum"


def _create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Create a session that reads one file per task, leaving the caller's session unchanged.

    The caller's other settings, such as storage credentials, are copied over.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _ONE_FILE_PER_TASK_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.unset(_MAX_PARTITION_NUM_KEY)
    return session


def _collect_distinct_from_first_lines(
    spark: SparkSession, location: str, expr: Column
) -> list:
    """Evaluate ``expr`` on the first non-empty line of each file and return the sorted distinct values.

    A limit below an aggregate runs every task only up to its first row, and an ``Observation`` captures those rows.
    """
    lines = (
        _create_file_per_task_session(spark).read.text(location).filter("value <> ''")
    )
    observation = Observation()
    values = lines.select(
        when(col("_metadata.file_block_start") == 0, expr).alias("value")
    )
    values.observe(observation, collect_set("value").alias("values")).limit(1).count()
    return sorted(observation.get["values"])


def read_distinct_first_lines(spark: SparkSession, location: str) -> list[str]:
    """Return the distinct first lines of the files, skipping leading empty lines."""
    return _collect_distinct_from_first_lines(spark, location, col("value"))


def read_first_line_per_file(
    spark: SparkSession, location: str
) -> list[tuple[str, str]]:
    """Return ``(path, first non-empty line)`` for each file that has one. Paths are glob-escaped for Spark readers."""
    # File URIs are percent-encoded, whereas readers take decoded paths and expand glob patterns in them.
    decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    escaped_path = regexp_replace(decoded_path, r"[\\*?\[\]{}]", r"\\$0")
    return [
        tuple(pair)
        for pair in _collect_distinct_from_first_lines(
            spark, location, array(escaped_path, "value")
        )
    ]
