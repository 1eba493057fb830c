"""Term counts over the ``tokens`` of analysed articles.

A term is a token that is neither a stop word nor a number. Tokens are counted first, so map-side aggregation
combines the most frequent ones and only the resulting vocabulary is filtered against the stop words.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    concat,
    count,
    count_if,
    desc,
    posexplode,
    size,
)

from boardmood.functions.dates import timestamp_ntz_literal
from boardmood.functions.measures import net_sentiment, sentiment_count_aggs
from boardmood.functions.tokens import explode_tokens, is_number
from boardmood.operators.lexicons import remove_stop_words
from boardmood.operators.ranking import top_k, top_k_per_group
from boardmood.scratch import materialize

TOP_TERMS_LIMIT = 80


def filter_valid_terms(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` is null, a number or a stop word."""
    term = col("term")
    return remove_stop_words(
        tokens.filter(term.isNotNull() & ~is_number(term)), stop_words
    )


def count_occurrences(articles: DataFrame) -> DataFrame:
    """Return each token's total count and document frequency as ``(term, n, n_articles)``.

    Each article's distinct tokens are exploded together with its full list to avoid shuffling (token, article) pairs.
    """
    token_arrays = articles.select("tokens", array_distinct("tokens").alias("distinct"))
    exploded = token_arrays.select(
        size("tokens").alias("size"),
        posexplode(concat("tokens", "distinct")).alias("pos", "term"),
    )
    in_full_list = col("pos") < col("size")
    return exploded.groupBy("term").agg(
        count_if(in_full_list).alias("n"), count_if(~in_full_list).alias("n_articles")
    )


def term_frequencies(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each term's total count and document frequency."""
    return filter_valid_terms(count_occurrences(articles), stop_words)


def term_counts(
    articles: DataFrame, stop_words: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each term's occurrences as ``n``, optionally grouped by the ``by`` columns."""
    tokens = articles.select(*by, explode_tokens())
    return filter_valid_terms(
        tokens.groupBy(*by, "term").agg(count("*").alias("n")), stop_words
    )


def term_rank_order() -> list[Column]:
    """Return the sort order for term rankings: count descending, with ties broken by code point order."""
    return [desc("n"), asc("term")]


def top_terms(
    counts: DataFrame, k: int = TOP_TERMS_LIMIT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` terms, optionally per group, with ``term_rank`` and ``weight`` relative to the top term."""
    sort_order = term_rank_order()
    ranked = (
        top_k_per_group(counts, list(by), sort_order, k, "term_rank")
        if by
        else top_k(counts, sort_order, k, "term_rank")
    )
    max_count = F.max("n").over(Window.partitionBy(*by).orderBy(*sort_order))
    return ranked.select(
        *by, "term", "term_rank", "n", (col("n") / max_count).alias("weight")
    )


def term_sentiment(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute sentiment counts and net sentiment over the articles that mention each term."""
    mentions = articles.select(
        "sentiment_label", explode_tokens(array_distinct("tokens"))
    )
    counts = filter_valid_terms(
        mentions.groupBy("term").agg(*sentiment_count_aggs()), stop_words
    )
    return counts.withColumn("net_sentiment", net_sentiment())


def surging_terms(
    articles: DataFrame,
    stop_words: DataFrame,
    since: datetime,
    base_days: int = 7,
    min_recent: int = 5,
    k: int = TOP_TERMS_LIMIT,
) -> DataFrame:
    """Rank terms by the lift in their relative frequency from ``since`` onwards versus the preceding ``base_days``."""
    created_at = col("created_at")
    tokens = articles.filter(
        created_at >= timestamp_ntz_literal(since - timedelta(days=base_days))
    ).select(
        (created_at >= timestamp_ntz_literal(since)).alias("recent"), explode_tokens()
    )
    period_aggs = count_if("recent").alias("n_recent"), count_if(~col("recent")).alias(
        "n_base"
    )
    counts = materialize(
        filter_valid_terms(tokens.groupBy("term").agg(*period_aggs), stop_words),
        "period_counts",
    )
    volume_ratio = counts.select(
        (F.sum("n_base") + 1) / (F.sum("n_recent") + 1)
    ).scalar()
    with_lift = counts.withColumn(
        "lift", (col("n_recent") + 1) / (col("n_base") + 1) * volume_ratio
    )
    sort_order = [desc("lift"), desc("n_recent"), asc("term")]
    ranked = top_k(
        with_lift.filter(col("n_recent") >= min_recent), sort_order, k, "term_rank"
    )
    return ranked.select("term", "term_rank", "n_recent", "n_base", "lift")
