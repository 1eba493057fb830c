"""Word segmentation for cleaned Chinese text.

``articles`` must have a ``clean_content`` column. Tokens preserve order, case and duplicates, and have length >= 2.
"""

from collections.abc import Callable, Iterable, Sequence
from copy import copy
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, greatest, length, lit

from boardmood.functions.text import WHITESPACE_CLASS
from boardmood.kernels import word_cuts
from boardmood.kernels.per_worker import cache_per_worker
from boardmood.operators.lexicons import collect_if_small, with_matched_words
from boardmood.schemas import ARTICLE_KEY
from boardmood.scratch import materialize

WORD_LIST_TYPE = "array<string>"

# Takes sorted (word, frequency) pairs and the full dictionary's total frequency, and returns a tokenizer function.
SegmenterLoader = Callable[
    [list[tuple[str, int | None]], int], Callable[[str], Iterable[str]]
]


def total_frequency(entries: DataFrame) -> int:
    """Sum a dictionary's frequencies, counting null or zero as 1. The result is at least 1."""
    return int(
        entries.select(F.sum(greatest("freq", lit(1)).cast("decimal(38)"))).first()[0]
        or 1
    )


class Dictionary:
    """Segmentation dictionary of ``(word, freq)`` entries, loaded lazily and snapshotted on first use.

    A dictionary within the broadcast limits is broadcast, so segmentation needs no shuffle. A larger one is
    joined to the articles, and each article is segmented using only the words it contains. ``key`` lists the
    columns that uniquely identify an article for that join.
    """

    def __init__(self, entries: DataFrame, key: Sequence[str] = ARTICLE_KEY):
        self.entries = entries.select("word", "freq")
        self.key = key
        self._has_own_worker = True

    @cached_property
    def frequencies(self) -> dict[str, int | None] | None:
        """The word-to-frequency mapping, or ``None`` if it is too large to broadcast."""
        table = collect_if_small(self.entries)
        return (
            None
            if table is None
            else dict(zip(table["word"].to_pylist(), table["freq"].to_pylist()))
        )

    @cached_property
    def total(self) -> int:
        """The :func:`total_frequency` of all entries, used to normalize frequencies to probabilities."""
        if self.frequencies is None:
            return total_frequency(self._table)
        return sum(freq or 1 for freq in self.frequencies.values()) or 1

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.entries.sparkSession.sparkContext.broadcast(
            word_cuts.build_lexicon(self.frequencies)
        )

    @cached_property
    def _table(self) -> DataFrame:
        return materialize(self.entries, "dictionary")

    def sharing_worker(self) -> "Dictionary":
        """Return a variant for use directly before a Python model, so each task needs only one worker for both.

        Spark can then fuse the segmentation UDF with the model's, which also stops it being inlined into later filters.
        """
        if self.frequencies is None:
            return self
        shared = copy(self)
        shared._broadcast, shared._has_own_worker = self._broadcast, False
        return shared

    def cut(
        self,
        articles: DataFrame,
        segment_fn: Callable,
        output_col: str,
        result_type: str = WORD_LIST_TYPE,
    ) -> DataFrame:
        """Segment each article with a :mod:`word_cuts` function and add the result as ``output_col``."""
        if self.frequencies is not None:
            lexicon = self._broadcast

            @arrow_udf(result_type)
            def segment(texts: pa.Array) -> pa.Array:
                return word_cuts.segment_texts(
                    texts.to_pylist(), segment_fn, lexicon.value
                )

            # Mark as nondeterministic, or Spark inlines the UDF into later filters and segments each text twice.
            segment_udf = (
                segment.asNondeterministic() if self._has_own_worker else segment
            )
            return articles.withColumn(output_col, segment_udf("clean_content"))

        total_freq = self.total

        def segment_batch(
            texts: list[str], frequencies: dict[str, int | None]
        ) -> pa.Array:
            return word_cuts.segment_texts(
                texts, segment_fn, word_cuts.build_lexicon(frequencies, total_freq)
            )

        return self.cut_with_words_found(
            articles, segment_batch, output_col, result_type
        )

    def cut_with_words_found(
        self,
        articles: DataFrame,
        segment_batch: Callable,
        output_col: str,
        result_type: str,
    ) -> DataFrame:
        """Add ``output_col`` by applying ``segment_batch`` to each batch of texts and its matching entries."""

        @arrow_udf(result_type)
        def segment(texts: pa.Array, matches: pa.Array) -> pa.Array:
            return segment_batch(
                texts.to_pylist(),
                {
                    entry["word"]: entry["freq"]
                    for entry in matches.flatten().to_pylist()
                },
            )

        joined = with_matched_words(articles, "clean_content", self._table, self.key)
        return joined.withColumn(
            output_col, segment.asNondeterministic()("clean_content", "words_found")
        ).drop("words_found")


# A transform that adds a ``tokens`` column to articles using a dictionary.
Segmenter = Callable[[DataFrame, Dictionary], DataFrame]


def with_tokens(articles: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``tokens`` by forward maximum matching, falling back to ASCII alphanumeric runs and skipping other text."""
    return dictionary.cut(articles, word_cuts.longest_match, "tokens")


def with_most_probable_tokens(articles: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``tokens`` and ``log_prob`` for the most probable segmentation, resolving overlaps by word frequency."""
    segmented = dictionary.cut(
        articles,
        word_cuts.most_probable,
        "best",
        f"struct<tokens: {WORD_LIST_TYPE}, log_prob: double>",
    )
    return segmented.select(*articles.columns, "best.*")


def with_external_tokens(
    articles: DataFrame, dictionary: Dictionary, load_segmenter: SegmenterLoader
) -> DataFrame:
    """Add ``tokens`` using an external segmenter, initialized once per worker with the dictionary's entries.

    If the dictionary is too large to broadcast, the segmenter is initialized per batch with only that batch's words.
    Both paths pass the full dictionary's total frequency, which is the only way a word affects texts that do not
    contain it. Results match on both paths if the segmenter normalizes by that total, not by the entries it was given.
    """
    total_freq = dictionary.total

    def tokenize_batch(
        texts: list[str], tokenize: Callable[[str], Iterable[str]]
    ) -> pa.Array:
        return pa.array(
            [list(tokenize(text)) if text else [] for text in texts],
            pa.list_(pa.string()),
        )

    if dictionary.frequencies is None:
        segmented = dictionary.cut_with_words_found(
            articles,
            lambda texts, matches: tokenize_batch(
                texts, load_segmenter(sorted(matches.items()), total_freq)
            ),
            "tokens",
            WORD_LIST_TYPE,
        )
    else:
        entries = articles.sparkSession.sparkContext.broadcast(
            sorted(dictionary.frequencies.items())
        )
        get_segmenter = cache_per_worker(
            articles.sparkSession, lambda: load_segmenter(entries.value, total_freq)
        )

        @arrow_udf(WORD_LIST_TYPE)
        def segment(texts: pa.Array) -> pa.Array:
            return tokenize_batch(texts.to_pylist(), get_segmenter())

        segmented = articles.withColumn(
            "tokens", segment.asNondeterministic()("clean_content")
        )
    length_filtered = F.filter(
        "tokens", lambda token: length(token) >= word_cuts.MIN_TOKEN_LENGTH
    )
    tokens = F.filter(
        length_filtered, lambda token: token.rlike(f"[^{WHITESPACE_CLASS}]")
    )
    return segmented.withColumn("tokens", tokens)
