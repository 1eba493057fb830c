"""Cheaper approximate aggregations with known error bounds, based on fixed-size sketches and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from boardmood.functions.measures import NEGATIVE, POSITIVE
from boardmood.functions.tokens import explode_tokens
from boardmood.operators.cleaning import with_clean_content
from boardmood.operators.ranking import top_k_per_group
from boardmood.operators.reports import (
    TREND_KEY,
    filter_labelled_with_day,
    with_report_day,
)
from boardmood.operators.sentiment import SentimentModel, with_sentiment
from boardmood.operators.terms import (
    TOP_TERMS_LIMIT,
    term_rank_order,
    filter_valid_terms,
)
from boardmood.schemas import ARTICLE_KEY
from boardmood.scratch import materialize

# Gives a frequent-items sketch of 65,536 slots, with a count error of at most 7 / 65,536 of all occurrences.
MAX_TRACKED_TERMS = 30_000
# Per-task sketches are merged in this many groups, so that no single task has to merge them all.
SKETCH_GROUPS = 256
# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_top_terms(
    articles: DataFrame, stop_words: DataFrame, k: int = TOP_TERMS_LIMIT
) -> DataFrame:
    """Return the top ``k`` terms by ``n_estimate``. Only sketches are shuffled, regardless of vocabulary size."""
    terms = filter_valid_terms(articles.select(explode_tokens()), stop_words)
    partial_counts = (
        terms.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k(term, {MAX_TRACKED_TERMS}, {MAX_TRACKED_TERMS})").alias(
                "frequent"
            )
        )
        .select(inline("frequent").alias("term", "n"))
    )
    estimates = partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    return (
        estimates.orderBy(*term_rank_order())
        .limit(k)
        .withColumnRenamed("n", "n_estimate")
    )


def _estimate_distinct_count(column: str) -> Column:
    # Hash first, because the sketch ignores empty strings.
    hashed_value = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed_value, HLL_PRECISION))


def estimate_daily_distinct_counts(
    articles: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return each day's exact article count and approximate distinct counts of authors and terms."""
    dated_articles = with_report_day(articles)
    author_counts = dated_articles.groupBy("report_day").agg(
        count("*").alias("n_articles"),
        _estimate_distinct_count("author").alias("authors_estimate"),
    )
    terms = filter_valid_terms(
        dated_articles.select("report_day", explode_tokens()), stop_words
    )
    term_counts = terms.groupBy("report_day").agg(
        _estimate_distinct_count("term").alias("terms_estimate")
    )
    return author_counts.join(term_counts, "report_day", "left").fillna(
        {"terms_estimate": 0}
    )


def estimate_confidence_quantiles(articles: DataFrame) -> DataFrame:
    """Compute approximate quantiles of model confidence per day and label, for drift monitoring."""
    score = col("sentiment_score")
    quantiles = percentile_approx(score, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_labelled_with_day(articles)
        .filter(score.isNotNull() & ~isnan(score))
        .groupBy(*TREND_KEY)
        .agg(
            count("*").alias("n_scores"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def sample_per_day(articles: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``size`` articles per day by taking those with the lowest seeded key hash.

    The sample depends only on the keys and the seed, so row order and partitioning do not affect it.
    """
    hash_order = [xxhash64(lit(seed), *ARTICLE_KEY).asc(), asc("article_id")]
    sampled_keys = top_k_per_group(
        articles.select(*ARTICLE_KEY), ["table_day"], hash_order, size, "draw"
    )
    return articles.join(
        materialize(sampled_keys.drop("draw"), "sample"), ARTICLE_KEY, "left_semi"
    )


def estimate_sentiment_shares(
    articles: DataFrame, model: SentimentModel, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each day's positive and negative shares by cleaning and scoring only a sample."""
    scored_sample = with_sentiment(
        with_clean_content(sample_per_day(articles, size, seed)), model
    )
    shares = scored_sample.groupBy("table_day").agg(
        count("*").alias("n_sampled"),
        (count_if(col("sentiment_label") == POSITIVE) / count("*")).alias(
            "positive_share"
        ),
        (count_if(col("sentiment_label") == NEGATIVE) / count("*")).alias(
            "negative_share"
        ),
    )
    return (
        articles.groupBy("table_day")
        .agg(count("*").alias("n_articles"))
        .join(shares, "table_day")
    )
