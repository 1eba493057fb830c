"""Extracts and scores reader comments, which ingestion excludes from the article body."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from boardmood.functions.measures import NEGATIVE, POSITIVE
from boardmood.functions.text import Cleaning
from boardmood.functions.urls import matches_domains
from boardmood.operators.cleaning import with_clean_content
from boardmood.operators.pages import PageLayout, parse_discussions, parse_saved_pages
from boardmood.operators.sentiment import SentimentModel, with_sentiment
from boardmood.schemas import SCORED_COMMENTS

# Comment positions start at 0, and the article body sorts before them.
ARTICLE_POSITION = -1


def extract_discussion_texts(
    article_pages_df: DataFrame, domains: tuple[str, ...], layout: PageLayout
) -> DataFrame:
    """Return ``(url, position, reader, text)`` for the article and each comment of every saved page on the domains.

    A missing reader or text becomes ''. Articles and comments share one table so the model can score both in one pass.
    """
    allowed_df = article_pages_df.filter(matches_domains(col("url"), domains))
    parsed_df = parse_saved_pages(allowed_df, partial(parse_discussions, layout=layout))
    texts = array_prepend(
        "comments", struct(lit("").alias("reader"), col("content").alias("text"))
    )
    exploded_df = parsed_df.select("url", posexplode(texts).alias("place", "said"))
    return exploded_df.select(
        "url", (col("place") + ARTICLE_POSITION).alias("position"), "said.*"
    ).fillna("")


def score_discussions(
    texts_df: DataFrame, model: SentimentModel, cleaning_config: Cleaning = Cleaning()
) -> DataFrame:
    """Clean and score each row from :func:`extract_discussion_texts` independently, the same way as an article body."""
    cleaned_df = with_clean_content(
        texts_df.withColumn("content", col("text")), cleaning_config
    )
    return with_sentiment(cleaned_df, model).select(*SCORED_COMMENTS.names)


def filter_comments(texts_df: DataFrame) -> DataFrame:
    """Keep only the comment rows, dropping article bodies."""
    return texts_df.filter(col("position") != ARTICLE_POSITION)


def summarize_reader_reactions(scored_df: DataFrame) -> DataFrame:
    """Per URL, return the article's label, counts of comments and distinct named readers, and comment sentiment."""
    is_comment = col("position") != ARTICLE_POSITION
    label = col("sentiment_label")
    counts_df = scored_df.groupBy("url").agg(
        F.max(when(~is_comment, label)).alias("article_label"),
        count_if(is_comment).alias("n_comments"),
        count_distinct(nullif("reader", lit(""))).alias("n_readers"),
        count_if(is_comment & (label == POSITIVE)).alias("n_positive"),
        count_if(is_comment & (label == NEGATIVE)).alias("n_negative"),
    )
    net_sentiment = (col("n_positive") - col("n_negative")) / greatest(
        "n_comments", lit(1)
    )
    return counts_df.withColumn("net_sentiment", net_sentiment)
