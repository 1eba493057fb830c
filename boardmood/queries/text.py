"""Queries that clean and segment the stored articles."""

from pyspark.sql import DataFrame, SparkSession

from boardmood.operators import new_words, segmentation
from boardmood.operators.cleaning import summarize_cleaning_impact, split_signature
from boardmood.operators.terms import term_counts, top_terms
from boardmood.plans.training import learn_words
from boardmood.queries.inputs import load_cleaned_articles, dictionary, stop_words
from boardmood.schemas import ARTICLE_KEY
from boardmood.scratch import new_scratch_path
from boardmood.sources.models import load_segmenter
from boardmood.sources.tables import read_table, repartition_if_needed


def strip_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored article into body and signature."""
    return split_signature(read_table(spark, data_dir, "daily_articles")).select(
        *ARTICLE_KEY, "body", "signature"
    )


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored article's text with the signature, system lines, quotes, links and symbols removed."""
    return load_cleaned_articles(spark, data_dir).select(*ARTICLE_KEY, "clean_content")


def cleaning_effect_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text cleaning statistics for each stored day. A spike indicates that the forum's format has changed."""
    return summarize_cleaning_impact(
        repartition_if_needed(read_table(spark, data_dir, "daily_articles"))
    )


def load_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dictionary file as one ``(word, freq)`` row per word."""
    return dictionary(spark, data_dir).entries


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct words in the stop-word file."""
    return stop_words(spark, data_dir)


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each stored article by longest match against the dictionary."""
    tokenized_df = segmentation.with_tokens(
        load_cleaned_articles(spark, data_dir), dictionary(spark, data_dir)
    )
    return tokenized_df.select(*ARTICLE_KEY, "tokens")


def segment_by_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored article's most probable segmentation and its log-probability, using dictionary frequencies."""
    segmented_df = segmentation.with_most_probable_tokens(
        load_cleaned_articles(spark, data_dir), dictionary(spark, data_dir)
    )
    return segmented_df.select(*ARTICLE_KEY, "tokens", "log_prob")


def segment_unknown_words(
    spark: SparkSession, data_dir: str, segmenter: segmentation.Segmenter | None = None
) -> DataFrame:
    """Tokenize each stored article with a segmenter that handles out-of-vocabulary words.

    If ``segmenter`` is None, a statistical segmenter is first trained on the stored articles, saved and reloaded.
    """
    word_dictionary = dictionary(spark, data_dir)
    if segmenter is None:
        model_path = new_scratch_path(spark, "learned_words")
        learn_words(
            repartition_if_needed(read_table(spark, data_dir, "daily_articles")),
            word_dictionary,
            model_path,
        )
        segmenter = load_segmenter(spark, f"learned:{model_path}")
    return segmenter(load_cleaned_articles(spark, data_dir), word_dictionary).select(
        *ARTICLE_KEY, "tokens"
    )


def dictionary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring out-of-vocabulary Chinese strings for an editor to review as possible new slang."""
    return new_words.find_dictionary_candidates(
        load_cleaned_articles(spark, data_dir), dictionary(spark, data_dir)
    )


def store_top_terms_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms for each stored day, computed directly from the raw articles."""
    group_cols = ["table_day"]
    return top_terms(
        term_counts(
            tokenize_articles(spark, data_dir), stop_words(spark, data_dir), group_cols
        ),
        by=group_cols,
    )
