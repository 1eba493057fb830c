"""Compute word cloud frequencies for words and two-word phrases, with one cloud per group of the ``by`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    concat_ws,
    count,
    inline_outer,
    size,
    struct,
    substring_index,
    when,
)

from boardmood.functions.measures import log_likelihood_ratio
from boardmood.functions.tokens import is_number, strip_plural_suffix, stem_term
from boardmood.operators.hot_keys import lookup
from boardmood.operators.lexicons import remove_stop_words
from boardmood.operators.terms import TOP_TERMS_LIMIT, top_terms
from boardmood.scratch import materialize

# Two words form a phrase if their log-likelihood ratio exceeds this threshold.
PHRASE_THRESHOLD = 30


def merge_term_variants(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge case variants and simple plurals under their most frequent spelling, returning ``(stem, term, n)``.

    A plural counts toward its spelling without the 's', but only if the singular occurs in some spelling.
    Both candidate spellings are carried through the aggregation to avoid a self-join on the vocabulary.
    """
    term = col("term")
    spellings = (
        counts.withColumns(
            {"stem": stem_term(term), "singular": strip_plural_suffix(term)}
        )
        .repartition(*by, "stem")
        .groupBy(*by, "stem", "singular")
        .agg(
            F.sum("n").alias("n"),
            bool_or(term == col("singular")).alias("singular_occurs"),
            F.min(struct(-col("n"), term)).alias("as_written"),
        )
    )
    top_singular = F.min(struct(-col("n"), "singular"))["singular"]
    canonical_term = when(bool_or("singular_occurs"), top_singular).otherwise(
        F.min("as_written")["term"]
    )
    return spellings.groupBy(*by, "stem").agg(
        canonical_term.alias("term"), F.sum("n").alias("n")
    )


def count_neighbours(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count bigrams as ``(term, next, n)``, skipping numbers. ``next`` is null for an article's last word."""
    word_arrays = articles.select(
        *by, F.filter("tokens", lambda token: ~is_number(token)).alias("words")
    )
    bigram_array = arrays_zip("words", F.slice("words", 2, size("words")))
    bigrams = word_arrays.select(*by, inline_outer(bigram_array).alias("term", "next"))
    return (
        bigrams.filter(col("term").isNotNull())
        .groupBy(*by, "term", "next")
        .agg(count("*").alias("n"))
    )


def _count_unigrams_and_bigrams(
    bigram_counts: DataFrame,
    stop_words: DataFrame,
    by: Sequence[str],
    word_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return unigram counts with variants merged, and bigram counts. Bigrams never contain or span a stop word."""
    counts = remove_stop_words(bigram_counts, stop_words)
    if word_counts is None:
        counts = materialize(counts, "neighbours")
        word_counts = counts.groupBy(*by, "term").agg(F.sum("n").alias("n"))
    unigrams = materialize(merge_term_variants(word_counts, by), "words")
    return unigrams, remove_stop_words(
        counts.filter(col("next").isNotNull()), stop_words, "next"
    )


def _detect_phrases(
    unigrams: DataFrame, bigrams: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Return the merged bigrams whose ``score`` exceeds the threshold, with their stems ``first`` and ``second``."""
    scored = merge_term_variants(
        bigrams.withColumn("term", concat_ws(" ", "term", "next")), by
    )
    # A bigram's stem is its lowercased first word followed by the stem of its second word.
    stems = {
        "first": strip_plural_suffix(substring_index("stem", " ", 1)),
        "second": substring_index("stem", " ", -1),
    }
    # A word's count bounds the number of bigrams it starts or ends, so unigram counts identify the skewed join keys.
    for side, stem in stems.items():
        side_counts = unigrams.select(
            *by, col("stem").alias(side), col("n").alias(f"n_{side}")
        )
        scored = lookup(
            scored.withColumn(side, stem),
            side_counts,
            [*by, side],
            "stem",
            "left",
            like=side_counts,
            size=f"n_{side}",
        )
    totals = unigrams.groupBy(*by).agg(F.sum("n").alias("total"))
    if by:
        scored = lookup(scored, totals, by, "stem", "left", like=totals, size="total")
    else:
        scored = scored.withColumn("total", totals.scalar())
    score = log_likelihood_ratio(*map(col, ("n", "n_first", "n_second", "total")))
    return scored.select(*by, "term", "n", score.alias("score"), *stems).filter(
        col("score") > threshold
    )


def find_collocations(
    articles: DataFrame, stop_words: DataFrame, threshold: float = PHRASE_THRESHOLD
) -> DataFrame:
    """Return ``(phrase, n, score)`` for strongly associated pairs of adjacent words."""
    phrases = _detect_phrases(
        *_count_unigrams_and_bigrams(count_neighbours(articles), stop_words, ()),
        (),
        threshold,
    )
    return phrases.select(col("term").alias("phrase"), "n", "score")


def build_word_cloud(
    articles: DataFrame,
    stop_words: DataFrame,
    k: int = TOP_TERMS_LIMIT,
    by: Sequence[str] = (),
    threshold: float = PHRASE_THRESHOLD,
    word_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` most frequent words and phrases. A phrase's count is subtracted from each of its words.

    Bigram counts are materialized so that word counts can be derived from them. If the tokens are cheap to
    rescan, pass the articles' :func:`term_counts` as ``word_counts`` to skip that materialization.
    """
    return build_word_cloud_from_bigrams(
        count_neighbours(articles, by), stop_words, k, by, threshold, word_counts
    )


def build_word_cloud_from_bigrams(
    bigram_counts: DataFrame,
    stop_words: DataFrame,
    k: int,
    by: Sequence[str],
    threshold: float = PHRASE_THRESHOLD,
    word_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`build_word_cloud` from the output of :func:`count_neighbours`."""
    unigrams, bigrams = _count_unigrams_and_bigrams(
        bigram_counts, stop_words, by, word_counts
    )
    # Phrases contain a space and word stems do not, so a phrase can be its own stem without a key collision.
    count_adjustments = _detect_phrases(unigrams, bigrams, by, threshold).selectExpr(
        *by,
        "stack(3, term, term, n, `first`, NULL, -n, `second`, NULL, -n) AS (stem, term, n)",
    )
    counts = (
        unigrams.unionByName(count_adjustments)
        .groupBy(*by, "stem")
        .agg(F.max("term").alias("term"), F.sum("n").alias("n"))
    )
    return top_terms(counts.filter(col("n") > 0), k, by)
