"""The article store: one row per day and article ID, backed by a catalog table or a relational database."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from boardmood.concurrency import run_concurrently
from boardmood.functions.dates import TABLE_PREFIX
from boardmood.operators.inventory import collect_distinct_days
from boardmood.operators.upserts import (
    apply_changes,
    compact_changes,
    get_pending_changes,
    with_sequence_columns,
)
from boardmood.schemas import ARTICLE_CHANGES, ARTICLES, STORED_ARTICLES
from boardmood.scratch import materialized
from boardmood.sources.database import WRITERS, ArticleDatabase
from boardmood.sources.day_table import DayPartitionedTable

DATABASE_CONF_PREFIX = "spark.boardmood.database."


class ArticleStore(Protocol):
    """The storage interface that jobs depend on."""

    def days(self) -> list[date]:
        """Return the stored days in ascending order."""

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the articles for the given days (default: all). Missing days are skipped, and no other day is read."""

    def read_versions(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like :meth:`read`, but include ``first_seq``, which changes whenever an article's body is replaced."""

    def upsert(self, articles: DataFrame) -> list[date]:
        """Idempotently upsert articles, given one row per day and ID, and return the days that changed."""

    def drop_days(self, days: Iterable[date]) -> list[date]:
        """Drop the given days and return those that existed."""


class ArticleTable:
    """A merge-on-read article store backed by two Parquet catalog tables; see :class:`DayPartitionedTable`.

    New articles are appended to the base table. Updates are appended to ``NAME_changes``, almost always without
    a body, and are applied at read time. A load therefore writes only new and changed rows.

    ``on_new_bodies`` is called after a load has been written, with the articles that are new or whose body was
    replaced. The DataFrame it receives is valid only during the call.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        on_new_bodies: Callable[[DataFrame], None] | None = None,
    ):
        self.table = DayPartitionedTable(spark, name, STORED_ARTICLES)
        self.changes = DayPartitionedTable(spark, f"{name}_changes", ARTICLE_CHANGES)
        self.on_new_bodies = on_new_bodies

    def days(self) -> list[date]:
        return self.table.days()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self._current(days).select(*ARTICLES.names)

    def read_versions(
        self, days: Iterable[date] | None = None, bodies: bool = True
    ) -> DataFrame:
        """Read articles with their ``first_seq``.

        ``bodies=False`` omits ``content``, which makes the rows small enough to apply changes in a single scan.
        """
        versions = self._current(days, sieved=bodies).select(
            *ARTICLES.names, "first_seq"
        )
        return versions if bodies else versions.drop("content")

    def upsert(self, articles: DataFrame) -> list[date]:
        """Upsert articles. Those that include their feed ``first_seq`` and ``last_seq`` may arrive out of order."""
        articles = with_sequence_columns(articles)
        stored_days = self.days()
        # Clean up changes orphaned by an interrupted retention run that had already dropped their day.
        self.changes.drop_days(set(self.changes.days()) - set(stored_days))
        if not stored_days:
            self.table.write(articles)
            if self.on_new_bodies:
                self.on_new_bodies(self.table.read())
            return self.days()
        # Merged versions are already partitioned by key, so comparing them directly avoids reshuffling the bodies.
        with materialized(
            get_pending_changes(
                articles, self._current(collect_distinct_days(articles))
            ),
            "changes",
        ) as pending:
            affected = pending.select("table_day", "is_new").distinct().collect()
            write_fns = {
                True: partial(self.table.write, pending.filter("is_new")),
                False: partial(self.changes.write, pending.filter("NOT is_new")),
            }
            run_concurrently(
                self.table.spark,
                [write_fns[is_new] for is_new in {row.is_new for row in affected}],
            )
            if self.on_new_bodies and affected:
                self.on_new_bodies(
                    pending.filter("is_new OR is_earlier").select(
                        *STORED_ARTICLES.names
                    )
                )
        self.compact(self.table.scattered_days())
        if fragmented_days := self.changes.scattered_days():
            self.changes.write(
                compact_changes(self.changes.read_writes(fragmented_days)),
                replace=fragmented_days,
            )
        return sorted({row.table_day for row in affected})

    def compact(self, days: Iterable[date] | None = None) -> list[date]:
        """Rewrite each day as a single partition with its changes applied, so that reading it needs no join.

        Defaults to all days that have changes or multiple partitions. Returns the compacted days.
        """
        if days is None:
            changed_days = self.changes.days()
            days = [
                day
                for day, count in self.table.writes_by_day().items()
                if count > 1 or day in changed_days
            ]
        if days := sorted(days):
            # A failure between these two steps is safe because reapplying the changes is idempotent.
            self.table.write(self._current(days), replace=days)
            self.changes.drop_days(days)
        return days

    def drop_days(self, days: Iterable[date]) -> list[date]:
        days = list(days)
        dropped_days = self.table.drop_days(days)
        self.changes.drop_days(days)
        return dropped_days

    def _current(self, days: Iterable[date] | None, sieved: bool = True) -> DataFrame:
        requested_days = set(self.days() if days is None else days)
        changed_days = sorted(requested_days.intersection(self.changes.days()))
        unchanged_df = self.table.read(sorted(requested_days.difference(changed_days)))
        if not changed_days:
            return unchanged_df
        changes_df = compact_changes(self.changes.read_writes(changed_days))
        return unchanged_df.unionByName(
            apply_changes(self.table.read(changed_days), changes_df, sieved)
        )


def open_store(spark: SparkSession, location: str) -> ArticleStore:
    """Open the store at ``location``, which is either a catalog table name or a JDBC URL.

    For JDBC, ``user``, ``password``, the table ``prefix`` and the number of ``writers`` are read from the session
    config under ``spark.boardmood.database``.
    """
    if not location.startswith("jdbc:"):
        return ArticleTable(spark, location)

    def get_conf(key: str, default: str | None = None) -> str | None:
        return spark.conf.get(DATABASE_CONF_PREFIX + key, default)

    credentials = {key: get_conf(key) for key in ("user", "password") if get_conf(key)}
    prefix = get_conf("prefix", TABLE_PREFIX)
    num_writers = int(get_conf("writers") or WRITERS)
    return ArticleDatabase(spark, location, credentials, prefix, writers=num_writers)
