"""Default settings and input loaders for the built-in queries."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from boardmood.operators.cleaning import with_clean_content
from boardmood.operators.segmentation import Dictionary
from boardmood.operators.sentiment import SentimentModel, build_cue_model
from boardmood.operators.upserts import with_sequence_columns
from boardmood.plans.analysis import Analyzer, get_analyzed_table
from boardmood.plans.dashboard import parse_token_lists
from boardmood.plans.ingest import build_crawl_config
from boardmood.scratch import new_scratch_table_name
from boardmood.session import limit_arrow_batch_size
from boardmood.sources.day_table import DayPartitionedTable
from boardmood.sources.store import ArticleTable
from boardmood.sources.tables import read_table, repartition_if_needed, get_table_path
from boardmood.sources.word_files import load_dictionary, load_stop_words

RUN_DAY = date(2026, 6, 3)
REPORT_TIME = datetime.combine(RUN_DAY, time.min)
DOMAINS = ("forum.example",)
CRAWL_CONFIG = build_crawl_config(RUN_DAY, DOMAINS)


def dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load the word segmentation dictionary."""
    return Dictionary(
        load_dictionary(spark, get_table_path(data_dir, "dictionary_lines"))
    )


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop words to exclude from term counts."""
    return load_stop_words(spark, get_table_path(data_dir, "stopword_lines"))


def model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Build the cue-based sentiment model from the ``sentiment_cues`` table."""
    return build_cue_model(read_table(spark, data_dir, "sentiment_cues"))


def load_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Build an analyzer from the dictionary and cue model in ``data_dir``.

    As a side effect, this calls :func:`limit_arrow_batch_size` on the session.
    """
    limit_arrow_batch_size(spark)
    return Analyzer(dictionary(spark, data_dir), model(spark, data_dir))


def load_cleaned_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored articles and add the ``clean_content`` column."""
    return with_clean_content(
        repartition_if_needed(read_table(spark, data_dir, "daily_articles"))
    )


def load_tokenized_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report snapshot with ``tokens`` parsed into arrays."""
    return parse_token_lists(
        repartition_if_needed(read_table(spark, data_dir, "report_snapshot"))
    )


def create_empty_store(spark: SparkSession) -> ArticleTable:
    """Create an empty article store in the scratch space."""
    return ArticleTable(spark, new_scratch_table_name(spark, "articles"))


def create_store_copy(spark: SparkSession, data_dir: str) -> ArticleTable:
    """Copy the stored articles into a scratch table partitioned by day."""
    store = create_empty_store(spark)
    store.upsert(read_table(spark, data_dir, "daily_articles"))
    return store


def create_analyzed_copy(spark: SparkSession, data_dir: str) -> DayPartitionedTable:
    """Analyze all stored articles and write them to a scratch table partitioned by day."""
    table = get_analyzed_table(spark, new_scratch_table_name(spark, "analyzed"))
    table.write(
        load_analyzer(spark, data_dir)(
            with_sequence_columns(
                repartition_if_needed(read_table(spark, data_dir, "daily_articles"))
            )
        )
    )
    return table
