"""Versioned outputs that are replaced atomically, such as the snapshot, dashboard panels and trained models.

Each version is written to a new numbered directory under the output location and is committed by writing a
marker file. Readers therefore see either the old version or the new one, never partial or missing data, and
a failed job leaves the old version current.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boardmood.files import (
    exists,
    resolve_hadoop_path,
    list_matching_names,
    write_marker,
)
from boardmood.sources.tables import create_empty_df

VERSION_PREFIX = "edition-"
PUBLISHED_MARKER = "_PUBLISHED"
# A long-running publisher retains this many of its own versions so that slow readers can finish.
OWN_VERSIONS_TO_RETAIN = 3

log = logging.getLogger(__name__)


class Publication:
    """Manages the output versions at one location. Concurrent publishers are not supported.

    An instance deletes only the old versions that it wrote itself. Versions from earlier runs are logged and
    left for an operator or a storage lifecycle policy to delete.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self._own_editions: list[str] = []

    @staticmethod
    @cache
    def at(spark: SparkSession, location: str) -> "Publication":
        """Return the process-wide publisher for a location, so that repeated jobs clean up their old versions."""
        return Publication(spark, location)

    def _names(self) -> list[str]:
        return list_matching_names(
            self.spark, self.location, VERSION_PREFIX + "[0-9]" * 9
        )

    def has_editions(self) -> bool:
        """Return whether any version exists, committed or not."""
        return bool(self._names())

    def current(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        paths = (f"{self.location}/{name}" for name in reversed(self._names()))
        return next(
            (
                path
                for path in paths
                if exists(self.spark, f"{path}/{PUBLISHED_MARKER}")
            ),
            None,
        )

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one, committed or not."""
        paths = [f"{self.location}/{name}" for name in self._names()]
        current_path = self.current()
        return paths[: paths.index(current_path)] if current_path in paths else []

    @contextmanager
    def new_edition(self) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        last_version = max(
            (int(name.removeprefix(VERSION_PREFIX)) for name in self._names()),
            default=0,
        )
        version_dir = f"{self.location}/{VERSION_PREFIX}{last_version + 1:09d}"
        yield version_dir
        write_marker(self.spark, f"{version_dir}/{PUBLISHED_MARKER}")
        self._own_editions.append(version_dir)
        if len(self._own_editions) > OWN_VERSIONS_TO_RETAIN:
            file_system, oldest_path = resolve_hadoop_path(
                self.spark, self._own_editions.pop(0)
            )
            file_system.delete(oldest_path, True)
        if len(self._own_editions) == 1 and (stale_paths := self.superseded()):
            log.warning(
                "%d editions of earlier runs can be cleared away, up to %s",
                len(stale_paths),
                stale_paths[-1],
            )

    def publish(self, df: DataFrame) -> None:
        """Write the DataFrame as Parquet and commit it as the current version."""
        with self.new_edition() as version_dir:
            df.write.parquet(version_dir)

    def read(self, schema: StructType, table: str = "") -> DataFrame:
        """Read the current version, or one ``table`` in it. Return an empty DataFrame if nothing is published."""
        path = self.current()
        return (
            self.spark.read.schema(schema).parquet(f"{path}/{table}")
            if path
            else create_empty_df(self.spark, schema)
        )
