"""Collocation extraction using only the counts of maximum-length word windows.

Every occurrence of a phrase, of any length, is the prefix of exactly one padded window. A ROLLUP over the window
columns therefore yields the counts of all shorter phrases, down to the total word count, without generating shorter
n-grams. A phrase's score is the minimum Dice coefficient over all ways to split it into two parts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    when,
)

from boardmood.llm.batches import whole_text
from boardmood.llm.steps import keeping_only_result, checkpoint_step
from boardmood.llm.word_windows import PADDING, count_windows, word_columns
from boardmood.operators.hot_keys import lookup
from boardmood.operators.ranking import top_k_per_group

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseSearch:
    """Collocation search settings. Candidates have 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped as a fragment if a single longer candidate accounts for at least ``absorbed_percent``
    percent of its occurrences.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("A phrase needs two words and one occurrence.")


def count_phrases(docs: DataFrame, search: PhraseSearch = PhraseSearch()) -> DataFrame:
    """Return ``lang``, ``words`` and frequency ``f`` for each n-gram with at least ``min_count`` occurrences.

    Overlapping occurrences are counted. Each language with at least one word also gets a row with empty ``words``
    that holds its total word count. A-Z are lowercased, and phrases never span ``.,;:!?`` or a line break. A null
    ``lang`` becomes ``und``, null text is treated as empty, duplicate rows all count, and other columns are ignored.
    """
    language = make_valid_utf8(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE))
    )
    texts_df = docs.select(language.alias("lang"), whole_text().alias("text"))
    word_cols = word_columns(search.max_words)
    rollup_df = (
        count_windows(texts_df, search.max_words, search.min_count)
        .rollup("lang", *word_cols)
        .agg(F.sum("n").alias("f"))
    )
    prefixes_df = rollup_df.filter("lang IS NOT NULL").select(
        "lang", array_compact(array(*word_cols)).alias("words"), "f"
    )
    is_frequent_or_total = (col("f") >= search.min_count) | (size("words") == 0)
    return prefixes_df.filter(is_frequent_or_total & ~array_contains("words", PADDING))


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(19)")


def _subphrase(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start, length), " ")


def score_phrases(
    counts_df: DataFrame, search: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Score the candidates from :func:`count_phrases` and drop fragments. Rows are keyed by ``lang`` and ``phrase``.

    ``a`` is the phrase frequency, and ``l`` and ``r`` are the frequencies of the left and right parts at the
    lowest-scoring split. ``score`` is ``2a / (l + r)`` in millionths, rounded down. Ties go to the leftmost split.
    """
    n_words = size("words")
    phrase = array_join("words", " ").alias("phrase")
    candidates_df = counts_df.filter(n_words >= 2)
    frequencies_df = counts_df.select("lang", phrase, "f")

    max_words = search.max_words
    spans = [
        (start, length)
        for length in range(2, max_words)
        for start in range(1, max_words - length + 2)
    ]
    subphrases = [
        when(
            (n_words > length) & (n_words >= start + length - 1),
            _subphrase(start, length),
        )
        for start, length in spans
    ]
    subphrases_df = candidates_df.select(
        "lang", explode(array(*subphrases).cast("array<string>")).alias("phrase"), "f"
    ).dropna()
    max_parent_freq_df = subphrases_df.groupBy("lang", "phrase").agg(
        F.max("f").alias("around")
    )

    split_pos = col("cut")
    splits_df = candidates_df.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    parts = _subphrase(1, split_pos).alias("head"), _subphrase(
        split_pos + 1, n_words
    ).alias("tail")
    splits_df = splits_df.select("lang", phrase, col("f").alias("a"), split_pos, *parts)
    head_freq_df = lookup(
        splits_df, frequencies_df.toDF("lang", "head", "l"), ["lang", "head"], "phrase"
    )
    split_freq_df = lookup(
        head_freq_df,
        frequencies_df.toDF("lang", "tail", "r"),
        ["lang", "tail"],
        "phrase",
        like=splits_df,
    )
    score = call_function(
        "div", 2 * SCORE_SCALE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    min_score_df = split_freq_df.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, split_pos, "l", "r")).alias("weakest")
    )

    is_fragment = coalesce(
        100 * _to_decimal("around") >= search.absorbed_percent * _to_decimal("a"),
        lit(False),
    )
    phrases_df = min_score_df.join(
        max_parent_freq_df, ["lang", "phrase"], "left"
    ).filter(~is_fragment)
    return phrases_df.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


@keeping_only_result
def find_collocations(
    docs: DataFrame, top: int = 2000, search: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Return the ``top`` rows of :func:`score_phrases` per language, with ``rank`` and the language's word count ``n``.

    Score ties are broken by descending frequency, then by byte order. Languages without candidates and empty inputs
    produce no rows. Nulls and duplicate rows are handled as in :func:`count_phrases`.
    """
    counts_df = checkpoint_step(count_phrases(docs, search), "phrase_counts")
    order_by = [desc("score"), desc("a"), asc("phrase")]
    top_df = top_k_per_group(
        score_phrases(counts_df, search), ["lang"], order_by, top, "rank"
    )
    totals_df = counts_df.filter(size("words") == 0).select("lang", col("f").alias("n"))
    return top_df.join(totals_df, "lang").select(
        "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )
