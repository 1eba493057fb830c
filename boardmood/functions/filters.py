"""Filter predicates for dashboard requests: time range and title keyword."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit, lower, try_reflect

from boardmood.functions.dates import timestamp_ntz_literal
from boardmood.kernels.keywords import to_java_regex

# Unicode case-insensitive matching, Unicode-aware \w and \b (for Chinese), and \n as the only line terminator.
KEYWORD_FLAGS = "(?iUd)"


def get_range_start(report_time: datetime, range_days: int) -> datetime:
    """Return the start of the time range, clamped to ``datetime.min`` or ``datetime.max`` on overflow."""
    try:
        return report_time - timedelta(days=range_days)
    except OverflowError:
        return datetime.min if range_days > 0 else datetime.max


def in_time_range(
    timestamp: Column, report_time: datetime, range_days: int | None
) -> Column:
    """Match timestamps at or after the range start, with no upper bound. Without a range, all match, even nulls."""
    if range_days is None:
        return lit(True)
    start = get_range_start(report_time, range_days)
    return (
        timestamp.isNotNull()
        if start == datetime.min
        else timestamp >= timestamp_ntz_literal(start)
    )


def matches_keyword(title: Column, keyword: str | None, regex: bool = True) -> Column:
    """Search titles for the keyword (a Perl-style regex by default), ignoring case. If unset, all match, even nulls."""
    if not keyword:
        return lit(True)
    if regex:
        return title.rlike(KEYWORD_FLAGS + to_java_regex(keyword))
    return lower(title).contains(lower(lit(keyword)))


def get_keyword_error(spark: SparkSession, keyword: str | None) -> str | None:
    """Return the Java regex compile error for a :func:`matches_keyword` keyword, or None if it is valid."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(
            KEYWORD_FLAGS + to_java_regex(keyword or "")
        )
    except IllegalArgumentException as error:
        return str(error).partition(" near index")[0]
    return None


def is_valid_keyword(keyword: Column) -> Column:
    """Check whether each keyword compiles as a regex. This is the column counterpart of :func:`get_keyword_error`."""

    @arrow_udf("string")
    def to_java_patterns(keywords: pa.Array) -> pa.Array:
        return pa.array(
            [
                KEYWORD_FLAGS + to_java_regex(value or "")
                for value in keywords.to_pylist()
            ],
            pa.string(),
        )

    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), to_java_patterns(keyword)
    ).isNotNull()
