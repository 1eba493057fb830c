"""Dry runs of the streaming jobs. Each replays tables as micro-batches and returns the final output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardmood.operators.crawl import Crawl
from boardmood.plans.analysis import get_analyzed_table
from boardmood.plans.dashboard import parse_token_lists
from boardmood.queries import inputs
from boardmood.queries.inputs import CRAWL_CONFIG, REPORT_TIME
from boardmood.schemas import ARTICLE_KEY
from boardmood.scratch import new_scratch_path, new_scratch_table_name
from boardmood.sources.editions import Publication
from boardmood.sources.tables import read_table
from boardmood.streaming.articles import analyze_new_articles, upsert_items
from boardmood.streaming.dashboard import (
    start_filter_kpis_stream,
    start_top_terms_stream,
    start_trend_stream,
)
from boardmood.streaming.feeds import StreamRun, replay_as_stream
from boardmood.streaming.monitor import TrendMonitor
from boardmood.streaming.pages import PageItems, start_item_stream


def _replay_input_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table_name).select(*columns or "*")
    )


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_scratch_path(spark, "stream_progress"))


def _create_output(spark: SparkSession) -> Publication:
    return Publication(spark, new_scratch_path(spark, "live_figures"))


def stream_item_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the item feed into a copy of the store and return all stored articles."""
    store = inputs.create_store_copy(spark, data_dir)
    items_df = _replay_input_table(spark, data_dir, "scraped_items")
    upsert_items(
        items_df,
        store,
        new_scratch_path(spark, "quarantine"),
        _create_stream_run(spark),
    ).awaitTermination()
    return store.read()


def stream_page_items(
    spark: SparkSession, data_dir: str, crawl: Crawl = CRAWL_CONFIG
) -> DataFrame:
    """Build the target day's items from streams of listing and article pages, which may arrive in any order."""
    item_store = PageItems(spark, new_scratch_path(spark, "page_items"), crawl)
    page_dfs = _replay_input_table(
        spark, data_dir, "listing_pages"
    ), _replay_input_table(spark, data_dir, "article_pages")
    start_item_stream(
        *page_dfs, item_store, _create_stream_run(spark)
    ).awaitTermination()
    return item_store.read()


def stream_analyze_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored articles through the analysis and return the analyzed table."""
    table = get_analyzed_table(spark, new_scratch_table_name(spark, "analyzed"))
    articles_df = _replay_input_table(spark, data_dir, "daily_articles")
    analyze_new_articles(
        articles_df,
        inputs.load_analyzer(spark, data_dir),
        table,
        _create_stream_run(spark),
    ).awaitTermination()
    return table.read().select(
        *ARTICLE_KEY,
        "created_at",
        "title",
        "tokens",
        "sentiment_label",
        "sentiment_score"
    )


def stream_live_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the analyzed articles and return the latest published daily trend."""
    articles_df = _replay_input_table(
        spark, data_dir, "report_snapshot", "created_at", "sentiment_label"
    )
    output = _create_output(spark)
    start_trend_stream(
        articles_df, output, _create_stream_run(spark)
    ).awaitTermination()
    return spark.read.parquet(output.current())


def stream_filter_kpis(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Stream the analyzed articles and return the latest published KPIs for each saved filter."""
    articles_df = _replay_input_table(
        spark, data_dir, "report_snapshot", "created_at", "title", "sentiment_label"
    )
    filters_df = read_table(spark, data_dir, "report_filters")
    output = _create_output(spark)
    start_filter_kpis_stream(
        articles_df, filters_df, report_time, output, _create_stream_run(spark)
    ).awaitTermination()
    return spark.read.parquet(output.current())


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the analyzed articles and return the latest published top terms."""
    articles_df = parse_token_lists(
        _replay_input_table(spark, data_dir, "report_snapshot", "tokens")
    )
    output = _create_output(spark)
    start_top_terms_stream(
        articles_df,
        inputs.stop_words(spark, data_dir),
        output,
        _create_stream_run(spark),
    ).awaitTermination()
    return spark.read.parquet(output.current())


def stream_live_monitor(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Store and score the streamed item feed, then return the latest published trend for each saved filter."""
    store = inputs.create_store_copy(spark, data_dir)
    filters_df = read_table(spark, data_dir, "report_filters")
    items_df = _replay_input_table(spark, data_dir, "scraped_items")
    output = _create_output(spark)
    monitor = TrendMonitor(
        store, inputs.model(spark, data_dir), filters_df, report_time, output.location
    )
    monitor.start(
        items_df, new_scratch_path(spark, "quarantine"), _create_stream_run(spark)
    ).awaitTermination()
    return spark.read.parquet(output.current())
