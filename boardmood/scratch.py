"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss.

Each application creates its own directory under ``spark.checkpoint.dir``. Only that directory is
deleted when the application exits.
"""

import atexit
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from boardmood.files import resolve_hadoop_path

_folders_by_application: dict[str, str] = {}
_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folders_by_application:
            file_system, hadoop_path = resolve_hadoop_path(
                spark, f"{_get_scratch_root(spark)}/boardmood_{uuid4().hex}"
            )
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _folders_by_application[app_id] = file_system.makeQualified(
                hadoop_path
            ).toString()
        return _folders_by_application[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{_get_application_dir(spark)}/{label}_{uuid4().hex}"


def new_scratch_table_name(spark: SparkSession, label: str) -> str:
    """Return a unique table name in a scratch database that is dropped when the application exits."""
    app_dir = _get_application_dir(spark)
    database = app_dir.rpartition("/")[2]
    with _lock:
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE {database} LOCATION {{folder}}",
                folder=f"{app_dir}/tables",
            )
            atexit.register(_drop_database, spark, database)
    return f"{database}.{label}_{uuid4().hex}"


def _drop_database(spark: SparkSession, database: str) -> None:
    # The catalog is unreachable if the session has already been stopped.
    with suppress(
        Py4JError, PySparkException, AttributeError, AssertionError, ConnectionError
    ):
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a downstream join broadcasts the result only if it is actually small.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so they don't accumulate in a long-running stream."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, path)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        file_system.delete(hadoop_path, True)
