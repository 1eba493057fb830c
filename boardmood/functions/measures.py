"""Sentiment count aggregates and derived metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    format_string,
    greatest,
    lit,
    log,
    rint,
    signum,
    try_divide,
    when,
)

POSITIVE, NEGATIVE = "Positive", "Negative"


def has_label(label: str) -> Column:
    """Check whether ``sentiment_label`` contains the label. Case-sensitive: 'Very Positive' matches, not 'POSITIVE'."""
    return col("sentiment_label").contains(label)


def sentiment_count_aggs(total_alias: str = "n_articles") -> list[Column]:
    """Return aggregates for the total (named ``total_alias``), positive and negative row counts."""
    return [
        F.count("*").alias(total_alias),
        count_if(has_label(POSITIVE)).alias("n_positive"),
        count_if(has_label(NEGATIVE)).alias("n_negative"),
    ]


def sum_aggs(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and coalescing a null sum to 0."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clamped to at least 1, so 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def net_sentiment() -> Column:
    """Return the net sentiment score, from -1 (all articles negative) to 1 (all articles positive)."""
    return safe_divide(col("n_positive") - col("n_negative"), col("n_articles"))


def percent_text(percent: Column) -> Column:
    """Format a non-negative double with a '%' suffix, rounding its exact value half-even to one decimal place.

    Spark's ``bround`` and ``format_string`` use the shortest decimal representation, so they treat 0.15 as
    a tie even though the double is slightly smaller. Here the value is scaled by ten as 8x + 2x, whose
    floating-point error can be recovered exactly (Dekker, 1971) and used to break these apparent ties.
    """
    scaled = percent * 8 + percent * 2
    error = percent * 2 - (scaled - percent * 8)
    tenths = rint(
        when(scaled % 1 == 0.5, scaled + signum(error) / 4).otherwise(scaled)
    ).cast("long")
    return format_string("%d.%d%%", floor(tenths / 10), tenths % 10)


def log_likelihood_ratio(
    pair_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute the log-likelihood ratio of a word pair's observed count against independence (Dunning, 1993)."""
    n, a, b, size = (
        count.cast("double") for count in (pair_count, first_count, second_count, total)
    )
    cells = [
        (n, a * b),
        (a - n, a * (size - b)),
        (b - n, (size - a) * b),
        (size - a - b + n, (size - a) * (size - b)),
    ]
    log_ratio = sum(
        when(
            observed > 0, observed * log(try_divide(observed, marginal_product / size))
        ).otherwise(0.0)
        for observed, marginal_product in cells
    )
    return when((first_count == total) | (second_count == total), 0.0).otherwise(
        2 * log_ratio
    )
