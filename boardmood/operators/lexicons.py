"""Dictionary and stop word handling, with broadcast and join strategies for matching a word list to texts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    get,
    left,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from boardmood.functions.text import (
    character_ngrams,
    split_on_whitespace,
    trim_whitespace,
)
from boardmood.operators.hot_keys import lookup
from boardmood.schemas import ARTICLE_KEY

# A word list within both limits is broadcast. A larger one is joined to the texts instead.
MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Longer words use a prefix of this length as their join key.
LOOKUP_PREFIX_LENGTH = 4


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Parse 'word frequency' lines into ``(word, freq)``, keeping each word's last line. Invalid frequencies are null."""
    split_lines = lines.select(
        "line_no", split_on_whitespace(col("line_text")).alias("fields")
    )
    word = get("fields", 0)
    raw_freq = get("fields", 1)
    freq = when(raw_freq.rlike(r"\A[0-9]{1,18}\z"), raw_freq.try_cast("long"))
    return (
        split_lines.filter(word.isNotNull())
        .groupBy(word.alias("word"))
        .agg(max_by(freq, "line_no").alias("freq"))
    )


def parse_stop_words(lines: DataFrame) -> DataFrame:
    """Return the distinct trimmed, non-blank lines as ``word``."""
    return (
        lines.select(trim_whitespace(col("line_text")).alias("word"))
        .filter(col("word") != "")
        .distinct()
    )


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame, column: str = "term"
) -> DataFrame:
    """Drop the rows whose ``column`` is a stop word, ignoring case."""
    # Spark would push an anti-join below the count aggregation and look up every token instead of each distinct one.
    joined = df.join(
        stop_words.select(lower("word").alias("stop")),
        lower(column) == col("stop"),
        "left",
    )
    return joined.filter(col("stop").isNull()).drop("stop")


def collect_if_small(words: DataFrame) -> pa.Table | None:
    """Collect the word list as an Arrow table, or return ``None`` if it exceeds the broadcast limits."""
    head = words.limit(MAX_BROADCAST_WORDS + 1).toArrow()
    return (
        head
        if head.num_rows <= MAX_BROADCAST_WORDS and head.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def with_matched_words(
    texts: DataFrame, column: str, words: DataFrame, key: Sequence[str] = ARTICLE_KEY
) -> DataFrame:
    """Add ``words_found``: the rows of ``words`` whose ``word`` occurs in the text, or null or empty if none do.

    Each text's character n-grams are joined to the word prefixes, so the word list can be any size. ``key``
    names the columns that uniquely identify a text.
    """
    entries = words.select(
        left("word", lit(LOOKUP_PREFIX_LENGTH)).alias("start"),
        struct(*words.columns).alias("entry"),
    )
    prefix_lengths = [
        length for (length,) in entries.select(F.length("start")).distinct().collect()
    ] or [1]
    ngrams = array_distinct(
        concat(*(character_ngrams(col(column), length) for length in prefix_lengths))
    )
    prefix_matches = lookup(
        texts.select(*key, explode(ngrams).alias("start")), entries, "start", key
    )
    candidates = prefix_matches.groupBy(*key).agg(
        collect_list("entry").alias("words_begun")
    )
    full_matches = F.filter(
        "words_begun", lambda entry: col(column).contains(entry["word"])
    ).alias("words_found")
    return texts.join(candidates, list(key), "left").select(
        *texts.columns, full_matches
    )
