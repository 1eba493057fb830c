"""Whitespace helpers, and the cleaning rules that strip boilerplate and noise from forum posts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F, as literal characters and as a regex class body.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1C-\x1F"
HAN_RANGE = r"\x{4E00}-\x{9FA5}"

# Cleaning removes the forum's system notes (originating site, article URL, edit notice), quoted
# lines, links, and everything except Chinese characters, ASCII letters, digits and whitespace.
SYSTEM_MARKERS = ("※ 發信站:", "※ 文章網址:", "※ 編輯:")
QUOTED_LINE_PATTERN = r"(?:\A|\n)>[^\n]*"
URL_PATTERN = rf"(?:https?://|www\.)[^{WHITESPACE_CLASS}]+"
WORD_CHARACTERS = rf"{HAN_RANGE}a-zA-Z0-9"

# A signature starts within this many lines of the end, at a "--" line with some text below it.
MAX_SIGNATURE_LINES = 14
_INLINE_WHITESPACE_PATTERN = rf"[{WHITESPACE_CLASS}&&[^\n]]*+"
_LAST_SIGNATURE_PATTERN = rf"(?s)\A.*(\n{_INLINE_WHITESPACE_PATTERN}--(?: [^\n]*+|{_INLINE_WHITESPACE_PATTERN})\n[{WHITESPACE_CLASS}]*+.+)"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def character_ngrams(text: Column, length: int) -> Column:
    """Extract all overlapping character n-grams of the given length in a single pass."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"), 1)


def _extract_signature_with_newline(text: Column) -> Column:
    """Extract the signature with its preceding newline, or ''. The first line therefore never starts a signature."""
    return regexp_extract(
        substring_index(text, "\n", -MAX_SIGNATURE_LINES - 1),
        _LAST_SIGNATURE_PATTERN,
        1,
    )


def signature(text: Column) -> Column:
    """Extract the last separator line and everything after it, or null if the post has no signature."""
    return nullif(substr(_extract_signature_with_newline(text), lit(2)), lit(""))


def strip_signature(text: Column) -> Column:
    """Remove the trailing signature, if any."""
    return substr(
        text, lit(1), F.length(text) - F.length(_extract_signature_with_newline(text))
    )


def strip_system_notes(
    text: Column, markers: tuple[str, ...] = SYSTEM_MARKERS
) -> Column:
    """Remove text from any marker to the end of its line. Markers are matched literally."""
    escaped_markers = [
        "".join(rf"\x{{{ord(character):X}}}" for character in marker)
        for marker in markers
        if marker
    ]
    return (
        regexp_replace(text, rf"(?:{'|'.join(escaped_markers)})[^\n]*", "")
        if escaped_markers
        else text
    )


def strip_quotes(text: Column) -> Column:
    """Remove lines that start with '>', along with the preceding newline."""
    return regexp_replace(text, QUOTED_LINE_PATTERN, "")


def strip_links(text: Column) -> Column:
    """Remove each URL up to the next whitespace."""
    return regexp_replace(text, URL_PATTERN, "")


def strip_symbols(text: Column, kept: str = WORD_CHARACTERS) -> Column:
    """Remove everything except whitespace and ``kept`` characters. No space is inserted, so '3.5%' becomes '35'."""
    return regexp_replace(text, f"[^{WHITESPACE_CLASS}{kept}]+", "")


class CleaningRule(NamedTuple):
    """A ``strip`` function with optional trigger substrings (``marks``). If set, a post must contain one of them."""

    strip: Callable[[Column], Column]
    marks: tuple[str, ...] = ()

    def apply(self, text: Column, raw_text: Column) -> Column:
        """Strip ``text``, first checking ``raw_text`` for ``marks``, which is several times cheaper than the regex."""
        if not self.marks:
            return self.strip(text)
        return when(
            reduce(or_, map(raw_text.contains, self.marks)), self.strip(text)
        ).otherwise(text)


@dataclass(frozen=True)
class Cleaning:
    """Cleaning settings: the forum's system note ``markers`` and the ``kept`` characters, as a regex class body."""

    markers: tuple[str, ...] = SYSTEM_MARKERS
    kept: str = WORD_CHARACTERS

    def rules(self) -> dict[str, CleaningRule]:
        """Return the rules in execution order. Each rule receives the output of the previous one."""
        marker_prefixes = tuple(dict.fromkeys(marker[:1] for marker in self.markers))
        return {
            "signature": CleaningRule(strip_signature, ("--",)),
            "system_line": CleaningRule(
                partial(strip_system_notes, markers=self.markers), marker_prefixes
            ),
            "quote": CleaningRule(strip_quotes, (">",)),
            "link": CleaningRule(strip_links, ("://", "www.")),
            "symbol": CleaningRule(partial(strip_symbols, kept=self.kept)),
        }
