"""Token array helpers, including CSV serialization and term normalization for the word cloud."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    when,
)

from boardmood.functions.text import split_on_whitespace

LIST_PUNCTUATION = "[]',"


def print_tokens(tokens: Column) -> Column:
    """Serialize a token array as ``['ab', 'cd']`` or ``[]``."""
    quoted = concat(lit("['"), array_join(tokens, "', '"), lit("']"))
    return when(size(tokens) == 0, "[]").otherwise(quoted)


def parse_tokens(printed: Column) -> Column:
    """Parse a serialized token list, preserving order and duplicates. Null input returns null."""
    for char in LIST_PUNCTUATION:
        printed = replace(printed, lit(char))
    return split_on_whitespace(printed)


def explode_tokens(tokens: Column | str = "tokens") -> Column:
    """Explode tokens into one ``term`` row each. A null or empty array yields one row with a null term.

    Spark adds an empty-array filter before a plain ``explode``, which would parse each list two more times.
    """
    return explode_outer(tokens).alias("term")


def is_number(token: Column) -> Column:
    """Check whether a token contains only ASCII digits. The comparison short-circuits the regex for most tokens."""
    return (token < ":") & token.rlike(r"\A[0-9]+\z")


def strip_plural_suffix(term: Column) -> Column:
    """Remove a trailing 's' or 'S' unless it is doubled. Most terms have none and skip the regex."""
    ends_in_s = term.endswith("s") | term.endswith("S")
    return when(ends_in_s, regexp_replace(term, r"(?<![sS])[sS]\z", "")).otherwise(term)


def stem_term(term: Column) -> Column:
    """Normalize a term by lowercasing it and removing a simple plural suffix."""
    return strip_plural_suffix(lower(term))
