"""Streaming monitor that stores and scores items as they arrive and keeps the saved filters' trends up to date.

A running aggregate would be incorrect: a title update can change which filters match an article, and a late item can
change its timestamp and label. Trends are therefore stored as counts per day partition, and each micro-batch
recomputes only the affected days from titles, timestamps and stored labels. The store is scanned for unlabeled bodies
at startup. After that, each load passes its new bodies to a scoring callback, so micro-batches never read stored bodies.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from boardmood.functions.text import Cleaning
from boardmood.operators.cleaning import with_clean_content
from boardmood.operators.reports import TREND_KEY, daily_trend
from boardmood.operators.saved_filters import evaluate_filters
from boardmood.operators.sentiment import SentimentModel, with_sentiment
from boardmood.operators.upserts import filter_unprocessed_articles
from boardmood.plans.ingest import load_items
from boardmood.schemas import BIGINT, BODY_KEY, BODY_LABELS, DATE, STRING, record
from boardmood.sources.day_table import DayPartitionedTable, build_day_filter
from boardmood.sources.editions import Publication
from boardmood.sources.store import ArticleTable
from boardmood.streaming.feeds import StreamRun

DAY_COUNTS = record(
    filter_id=BIGINT,
    table_day=DATE,
    report_day=DATE,
    sentiment_label=STRING,
    n_articles=BIGINT,
)


@dataclass(frozen=True)
class TrendMonitor:
    """Publishes the trend of every saved filter to ``output``.

    Labels are stored next to the article table in ``NAME_labels``, and daily counts under ``output/by_day``. Both are
    valid only for one model, filter set and report time. Every step is safe to retry after a restart. No other job may
    load the store while the monitor runs; data loaded while it is stopped is scored and counted on the next start.
    """

    store: ArticleTable
    model: SentimentModel
    filters: DataFrame
    report_time: datetime
    output: str
    cleaning: Cleaning = Cleaning()

    def start(
        self, items: DataFrame, quarantine_path: str, run: StreamRun
    ) -> StreamingQuery:
        """Publish trends for the current store contents, then republish after each micro-batch of items."""
        scoring_store = ArticleTable(
            self.store.table.spark, self.store.table.name, on_new_bodies=self._score
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            # A late item can recreate an expired day partition; drop stale labels so its body is not labeled twice.
            self._drop_expired_labels()
            self.refresh(
                load_items(batch_df, scoring_store, quarantine_path), all_scored=True
            )

        # The full refresh also covers rows stored by an interrupted batch, which will not report them again on replay.
        self.refresh(self.store.days())
        return run.start(items, process_batch)

    def refresh(self, days: list[date], all_scored: bool = False) -> None:
        """Recompute counts for the given day partitions, drop counts for expired days, and publish the trends.

        Unlabeled bodies in those partitions are scored first, unless ``all_scored`` is set.
        """
        spark = self.store.table.spark
        stored_days = set(self.store.days())
        labels = self._labels
        if not all_scored:
            self._drop_expired_labels()
            self._score(
                filter_unprocessed_articles(
                    self.store.read_versions(days), labels.read(days)
                )
            )

        articles = self.store.read_versions(days, bodies=False)
        body_key = struct(*BODY_KEY).alias("body")
        labeled = articles.select(body_key, "*").join(
            labels.read(days).select(body_key, "sentiment_label"), "body"
        )
        counts = evaluate_filters(
            self.filters,
            self.report_time,
            lambda filter_set: daily_trend(
                filter_set.tag(labeled), ["request", "table_day"]
            ),
        )
        by_day = Publication.at(spark, f"{self.output}/by_day")
        by_day.publish(
            counts.unionByName(
                by_day.read(DAY_COUNTS).filter(
                    build_day_filter(stored_days.difference(days))
                )
            )
        )
        trends = (
            by_day.read(DAY_COUNTS)
            .groupBy("filter_id", *TREND_KEY)
            .agg(F.sum("n_articles").alias("n_articles"))
        )
        Publication.at(spark, self.output).publish(trends)

    @property
    def _labels(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.store.table.spark, f"{self.store.table.name}_labels", BODY_LABELS
        )

    def _score(self, articles: DataFrame) -> None:
        self._labels.append(
            with_sentiment(with_clean_content(articles, self.cleaning), self.model)
        )

    def _drop_expired_labels(self) -> None:
        self._labels.drop_days(set(self._labels.days()) - set(self.store.days()))
