"""Day-partitioned catalog table with crash-safe writes: an interrupted job never loses or duplicates rows."""

import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from boardmood.files import resolve_hadoop_path
from boardmood.sources.tables import create_empty_df

# Keep row groups small: a task reads at least one, and analysing articles costs far more than reading them.
ROW_GROUP_BYTES = 8 * 2**20
SALTS_PER_DAY = 8
# Compaction threshold. A stream that writes every minute compacts a day's partitions once an hour.
MAX_WRITES_PER_DAY = 60
LATEST_TIME_PROPERTY_PREFIX = "boardmood.latest_time."


def build_day_filter(days: Iterable[date]) -> Column:
    """Build a predicate that matches ``table_day`` against the given days and allows partition pruning."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"table_day IN ({literals})") if literals else lit(False)


class Partition(NamedTuple):
    """Identifies the partition created by one write to one revision of a day."""

    table_day: date
    revision: int
    write_id: int

    @classmethod
    def of(cls, path: str) -> "Partition":
        """Parse the partition values from the last three segments of a path."""
        day, revision, write_id = (
            segment.partition("=")[2] for segment in path.split("/")[-3:]
        )
        return cls(date.fromisoformat(day), int(revision), int(write_id))


class DayPartitionedTable:
    """A managed Parquet table of articles in which every write creates new partitions.

    The catalog registers a partition only after all its files are written, so partial output from an interrupted
    job is never read. Overwriting an existing partition could lose rows, and appending to one could duplicate them.
    A day is replaced by writing a higher revision and then dropping the lower one. Readers use the highest revision.

    The catalog owns the files and deletes them when a partition is dropped. The table is stored under its
    database's location. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.schema = schema

    def days(self) -> list[date]:
        """Return the stored days in ascending order, using only catalog metadata."""
        return list(_get_current_revisions(self._partitions()))

    def writes_by_day(self) -> dict[date, int]:
        """Return the number of partitions for each stored day."""
        return Counter(p.table_day for p in self._partitions())

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days (default: all). Files of other days are neither listed nor read."""
        return self.read_writes(days).drop("write_id")

    def read_writes(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like :meth:`read`, but include ``write_id``, which increases with each write."""
        partitions = self._partitions()
        if not partitions:
            return create_empty_df(self.spark, self.schema).withColumn(
                "write_id", lit(0).cast("long")
            )
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        for day, revision in {
            (p.table_day, p.revision) for p in _get_superseded_partitions(partitions)
        }:
            df = df.filter(~build_day_filter([day]) | (col("revision") != revision))
        return (df if days is None else df.filter(build_day_filter(days))).select(
            *self.schema.names, "write_id"
        )

    def write(
        self, df: DataFrame, replace: Collection[date] = (), rebalance: bool = True
    ) -> None:
        """Append rows to their days, creating days as needed. For days in ``replace``, they overwrite the old rows.

        With ``rebalance=False`` there is no shuffle, and each task writes one file per day in its input. Use this for
        data that spans few days or was read from another day-partitioned table.
        """
        self._create()
        partitions = self._partitions()
        # A timestamp-based ID keeps a retry from colliding with files left by a failed attempt.
        write_id = max([time.time_ns() // 1000, *(p.write_id + 1 for p in partitions)])
        revisions = _get_current_revisions(partitions)
        retained = ", ".join(
            f"DATE '{day}', {revisions[day]}L"
            for day in revisions
            if day not in replace
        )
        revision = (
            f"coalesce(try_element_at(map({retained}), table_day), {write_id}L)"
            if retained
            else f"{write_id}L"
        )
        # Salting spreads a skewed day across tasks. Rebalancing then splits large partitions and coalesces small ones.
        salt = pmod(xxhash64("article_id"), lit(SALTS_PER_DAY))
        salted_df = df.withColumns(
            {"revision": expr(revision), "write_id": lit(write_id), "salt": salt}
        )
        output_df = (
            salted_df.hint("rebalance", "table_day", "salt") if rebalance else salted_df
        )
        output_df.select(*self.spark.table(self.name).columns).write.insertInto(
            self.name
        )
        self._drop(_get_superseded_partitions(self._partitions()))

    def append(self, df: DataFrame) -> None:
        """Append rows, then compact each day with more than ``MAX_WRITES_PER_DAY`` partitions into one partition."""
        self.write(df)
        if fragmented_days := self.scattered_days():
            self.write(self.read(fragmented_days), replace=fragmented_days)

    def scattered_days(self) -> list[date]:
        """Return the days that have enough partitions to need compaction."""
        return [
            day
            for day, num_writes in self.writes_by_day().items()
            if num_writes > MAX_WRITES_PER_DAY
        ]

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> list[date]:
        """Apply inserts and updates, distinguished by ``is_new``, and return the affected days.

        Insert-only days are appended to unless they need compaction; the other affected days are rewritten.
        ``merge_fn`` takes the existing rows of the days to rewrite and the changes, and returns those rows with
        the updates applied, plus all inserted rows.
        """
        insert_only_by_day = dict(
            changes.groupBy("table_day").agg(bool_and("is_new")).collect()
        )
        days_to_rewrite = [
            day
            for day, is_insert_only in insert_only_by_day.items()
            if not is_insert_only
        ]
        days_to_rewrite += [
            day for day in self.scattered_days() if day in insert_only_by_day
        ]
        if insert_only_by_day:
            self.write(
                merge_fn(self.read(days_to_rewrite), changes),
                replace=days_to_rewrite,
                rebalance=rebalance,
            )
        else:
            self._drop(_get_superseded_partitions(self._partitions()))
        return sorted(insert_only_by_day)

    def drop_days(self, days: Iterable[date]) -> list[date]:
        """Drop the given days and their data, and return the days that existed."""
        days_to_drop = set(days)
        partitions = [p for p in self._partitions() if p.table_day in days_to_drop]
        self._drop(partitions)
        return list(_get_current_revisions(partitions))

    def unlisted_folders(self) -> list[str]:
        """Return the orphaned partition directories left by interrupted writes.

        No job reads or expires them. Call this only while no write is in progress.
        """
        if not self.spark.catalog.tableExists(self.name):
            return []
        location = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
            .filter("col_name = 'Location'")
            .first()[1]
        )
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{location}/table_day=*/revision=*/write_id=*"
        )
        paths = (
            entry.getPath().toString() for entry in file_system.globStatus(pattern)
        )
        registered = self._partitions()
        return [path for path in paths if Partition.of(path) not in registered]

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}, revision BIGINT, write_id BIGINT) "
            f"USING parquet OPTIONS ('parquet.block.size' = {ROW_GROUP_BYTES}) "
            "PARTITIONED BY (table_day, revision, write_id)"
        )

    def _partitions(self) -> list[Partition]:
        """Return all partitions in ascending order."""
        if not self.spark.catalog.tableExists(self.name):
            return []
        return sorted(
            Partition.of(path)
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def _drop(self, partitions: list[Partition]) -> None:
        if not partitions:
            return
        if self.spark.catalog.getTable(self.name).tableType != "MANAGED":
            raise ValueError(
                f"{self.name} must be a managed table: dropping a day would leave its files behind."
            )
        specs = (
            "PARTITION (table_day = '{}', revision = {}, write_id = {})".format(*p)
            for p in partitions
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")


class TimeIndexedDayTable(DayPartitionedTable):
    """A day-partitioned table that records each partition's maximum ``created_at`` in the table properties.

    An article's ``table_day`` can differ from its ``created_at`` date, so pruning days by time needs these statistics.
    """

    def write(
        self, df: DataFrame, replace: Collection[date] = (), rebalance: bool = True
    ) -> None:
        super().write(df, replace, rebalance)
        recorded_times = self._noted_times()
        partitions = self._partitions()
        if unindexed := [
            p for p in partitions if _get_time_property_key(p) not in recorded_times
        ]:
            written_df = self.read_writes().filter(
                col("write_id").isin({p.write_id for p in unindexed})
            )
            max_df = written_df.groupBy("table_day", "write_id").agg(
                F.max("created_at").cast("string").alias("time")
            )
            times = {_get_time_property_key(row): row.time for row in max_df.collect()}
            props = ", ".join(
                f"'{key}' = '{times.get(key) or ''}'"
                for key in map(_get_time_property_key, unindexed)
            )
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({props})")
        if stale_keys := recorded_times.keys() - map(
            _get_time_property_key, partitions
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ({', '.join(map(repr, stale_keys))})"
            )

    def days_since(self, start: datetime) -> list[date]:
        """Return the days that may contain articles created at or after ``start``.

        A partition whose maximum timestamp has not been recorded yet is assumed to match.
        """
        recorded = self._noted_times()
        times = (
            (p.table_day, recorded.get(_get_time_property_key(p), str(datetime.max)))
            for p in self._partitions()
        )
        return sorted(
            {
                day
                for day, max_time in times
                if max_time and datetime.fromisoformat(max_time) >= start
            }
        )

    def _noted_times(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {
            key: value
            for key, value in properties
            if key.startswith(LATEST_TIME_PROPERTY_PREFIX)
        }


def _get_time_property_key(partition: Partition) -> str:
    return f"{LATEST_TIME_PROPERTY_PREFIX}{partition.table_day}.{partition.write_id}"


def _get_current_revisions(partitions: list[Partition]) -> dict[date, int]:
    return {p.table_day: p.revision for p in partitions}


def _get_superseded_partitions(partitions: list[Partition]) -> list[Partition]:
    current_revisions = _get_current_revisions(partitions)
    return [p for p in partitions if p.revision < current_revisions[p.table_day]]
