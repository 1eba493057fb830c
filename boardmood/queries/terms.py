"""Term statistics queries on the analyzed snapshot."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from boardmood.operators import estimates, terms, topics, word_cloud
from boardmood.operators.saved_filters import (
    top_terms_per_filter,
    word_cloud_per_filter,
)
from boardmood.queries.inputs import REPORT_TIME, stop_words, load_tokenized_snapshot
from boardmood.sources.tables import read_table


def _load_articles_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_tokenized_snapshot(spark, data_dir), stop_words(spark, data_dir)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's total count and document frequency, excluding stop words and numeric tokens."""
    return terms.term_frequencies(*_load_articles_and_stop_words(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms by exact count, without merging spelling variants."""
    return terms.top_terms(
        terms.term_counts(*_load_articles_and_stop_words(spark, data_dir))
    )


def fold_term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts with case variants and simple plurals merged under the most frequent spelling."""
    merged_df = word_cloud.merge_term_variants(
        terms.term_counts(*_load_articles_and_stop_words(spark, data_dir))
    )
    return merged_df.select(lower("term").alias("term_key"), "term", "n")


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams whose words are strongly associated."""
    return word_cloud.find_collocations(*_load_articles_and_stop_words(spark, data_dir))


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted words and phrases for the word cloud."""
    return word_cloud.build_word_cloud(*_load_articles_and_stop_words(spark, data_dir))


def surging_terms(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the terms with the highest frequency lift in the last day relative to the preceding week."""
    return terms.surging_terms(
        *_load_articles_and_stop_words(spark, data_dir),
        since=report_time - timedelta(days=1)
    )


def term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment over the articles that mention each term, such as a stock name."""
    return terms.term_sentiment(*_load_articles_and_stop_words(spark, data_dir))


def filter_top_terms(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the most frequent terms for each saved filter."""
    articles_df, stop_words_df = _load_articles_and_stop_words(spark, data_dir)
    return top_terms_per_filter(
        articles_df,
        read_table(spark, data_dir, "report_filters"),
        report_time,
        stop_words_df,
    )


def filter_word_clouds(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the dashboard word cloud for each saved filter, including collocations and merged spelling variants."""
    articles_df, stop_words_df = _load_articles_and_stop_words(spark, data_dir)
    return word_cloud_per_filter(
        articles_df,
        read_table(spark, data_dir, "report_filters"),
        report_time,
        stop_words_df,
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms with a sketch, for vocabularies too large to count exactly."""
    return estimates.estimate_top_terms(*_load_articles_and_stop_words(spark, data_dir))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors and terms per day."""
    return estimates.estimate_daily_distinct_counts(
        *_load_articles_and_stop_words(spark, data_dir)
    )


def discover_topics(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Discover market topics in the articles and return each topic's top terms, volume and sentiment."""
    return topics.discover_topics(
        *_load_articles_and_stop_words(spark, data_dir), topics=count
    )
