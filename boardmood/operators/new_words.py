"""Finds out-of-vocabulary (OOV) Chinese words in articles, such as new slang."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, left, length, lit, substr

from boardmood.kernels.word_cuts import most_probable_with_unknown, unmatched_runs
from boardmood.operators.segmentation import Dictionary, Segmenter, total_frequency
from boardmood.operators.terms import count_occurrences
from boardmood.scratch import materialize

# Only short candidates are shown for manual review. Chinese words average about two characters.
MAX_CANDIDATE_LENGTH = 4
CHARACTERS_PER_WORD = 2


def _count_recurring_runs(runs: DataFrame, min_articles: int) -> DataFrame:
    return count_occurrences(runs).filter(col("n_articles") >= min_articles)


def find_dictionary_candidates(
    articles: DataFrame, dictionary: Dictionary, min_articles: int = 5
) -> DataFrame:
    """Return ``(candidate, n, n_articles)`` for short, recurring character runs that longest match leaves unmatched."""
    unmatched = dictionary.cut(articles, unmatched_runs, "tokens")
    candidates = _count_recurring_runs(unmatched, min_articles).filter(
        length("term") <= MAX_CANDIDATE_LENGTH
    )
    return candidates.withColumnRenamed("term", "candidate")


def learn_oov_words(
    articles: DataFrame, dictionary: Dictionary, min_articles: int = 2
) -> DataFrame:
    """Return ``(word, freq)`` for recurring OOV words of any length, with frequencies scaled to the dictionary's.

    An OOV word may contain a single-character word, so only multi-character words act as boundaries. A run is dropped
    if it is no more frequent than the run without its first or last character, since the extra character is noise.
    """
    multi_char_dictionary = Dictionary(
        dictionary.entries.filter(length("word") > 1), dictionary.key
    )
    unmatched = multi_char_dictionary.cut(articles, unmatched_runs, "tokens")
    runs = materialize(
        unmatched.select("tokens", length("clean_content").alias("characters")),
        "unmatched_runs",
    )
    run_counts = materialize(
        _count_recurring_runs(runs, min_articles).select(
            col("term").alias("word"), "n"
        ),
        "run_counts",
    )

    substrings = array(substr("word", lit(2)), left("word", length("word") - 1))
    substring_counts = run_counts.withColumn("core", explode(substrings)).join(
        run_counts.toDF("core", "n_core"), "core"
    )
    oov_words = run_counts.join(
        substring_counts.filter(col("n") <= col("n_core")).select("word"),
        "word",
        "left_anti",
    )
    estimated_word_count = runs.select(
        F.sum("characters") / CHARACTERS_PER_WORD
    ).scalar()
    freq = ceil(
        col("n") / estimated_word_count * float(total_frequency(dictionary.entries))
    )
    return oov_words.select("word", freq.alias("freq"))


def build_statistical_segmenter(learned_words: DataFrame) -> Segmenter:
    """Build a maximum-probability segmenter that extends a dictionary with the words from :func:`learn_oov_words`.

    Consecutive characters that match neither word list are kept as one token, so unseen words are preserved.
    No learning happens during segmentation, so an article's tokens do not depend on the other articles in its batch.
    """

    @cache
    def extend_dictionary(dictionary: Dictionary) -> Dictionary:
        oov_words = learned_words.join(dictionary.entries, "word", "left_anti")
        return Dictionary(dictionary.entries.unionByName(oov_words), dictionary.key)

    return lambda articles, dictionary: extend_dictionary(dictionary).cut(
        articles, most_probable_with_unknown, "tokens"
    )
