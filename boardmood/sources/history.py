"""Revision history of each article's title and vote badge, which the store's upsert overwrites."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardmood.operators.inventory import collect_distinct_days
from boardmood.operators.items import accepted_items, route_to_days
from boardmood.operators.revisions import (
    build_initial_revisions,
    build_next_revisions,
    states_at,
    with_revision_end,
)
from boardmood.schemas import ARTICLE_KEY, OPENED_REVISIONS
from boardmood.sources.day_table import DayPartitionedTable


class ArticleHistory:
    """Article revisions stored in an append-only catalog table; see :class:`DayPartitionedTable`.

    All revisions that one load adds to an article go into a single partition, which is committed atomically.
    Retrying an interrupted load therefore creates no duplicate revisions and no gaps in the revision numbers.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.table = DayPartitionedTable(spark, name, OPENED_REVISIONS)

    def record(self, items: DataFrame, stored_df: DataFrame) -> None:
        """Append the revisions created by a batch of feed items. Batches must be in ``seq`` order and may be replayed.

        ``stored_df`` holds the store's articles before this batch is loaded. Those with no history yet get an initial
        revision. Items that the store would reject are ignored.
        """
        versions = route_to_days(accepted_items(items))
        initial = build_initial_revisions(stored_df)
        affected_days = collect_distinct_days(
            versions.select("table_day").union(initial.select("table_day"))
        )
        existing = self.table.read(affected_days)
        new_initial = initial.join(
            existing.filter("number = 1"), ARTICLE_KEY, "left_anti"
        )
        self.table.append(
            new_initial.unionByName(
                build_next_revisions(versions, existing.unionByName(new_initial))
            )
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the article revisions for the given days (default: all), each valid from ``from_seq`` to ``to_seq``."""
        return with_revision_end(self.table.read(days))

    def states_at(self, seq: int, days: Iterable[date] | None = None) -> DataFrame:
        """Return the titles and badges in the store as of feed item ``seq``, inclusive."""
        return states_at(self.table.read(days), seq)
