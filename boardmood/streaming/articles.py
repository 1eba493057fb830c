"""Streaming ingestion and analysis of articles.

Both streams keep their state in their output tables, where retention cleans it up. Neither sets a watermark,
because a late-arriving article must still be written to its own day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boardmood.operators.inventory import collect_distinct_days
from boardmood.operators.upserts import with_sequence_columns
from boardmood.plans.analysis import Analyzer
from boardmood.plans.ingest import load_items
from boardmood.schemas import ARTICLE_KEY
from boardmood.sources.day_table import DayPartitionedTable
from boardmood.sources.store import ArticleTable
from boardmood.streaming.feeds import StreamRun


def upsert_items(
    items: DataFrame, store: ArticleTable, quarantine_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert a stream of feed items into the store. Duplicate or out-of-order delivery does not affect the result."""
    return run.start(
        items, lambda batch_df, _: load_items(batch_df, store, quarantine_path)
    )


def analyze_new_articles(
    articles: DataFrame, analyzer: Analyzer, table: DayPartitionedTable, run: StreamRun
) -> StreamingQuery:
    """Analyse each new article and append it to ``table`` exactly once. Duplicates are dropped before inference."""

    def append_new_articles(batch_df: DataFrame, _: int) -> None:
        existing_keys = table.read(collect_distinct_days(batch_df)).select(*ARTICLE_KEY)
        new_articles = batch_df.dropDuplicates(ARTICLE_KEY).join(
            existing_keys, ARTICLE_KEY, "left_anti"
        )
        table.append(analyzer(with_sequence_columns(new_articles)))

    return run.start(articles, append_new_articles)
