"""Parsers for the forum's three date/time formats, and date helpers for the daily run.

All timestamps are in the forum's local wall-clock time (``timestamp_ntz``). They are never converted to
time-zone-aware timestamps, so results do not depend on the session time zone or its daylight-saving gaps.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    datediff,
    find_in_set,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    struct,
    try_make_timestamp_ntz,
    when,
)

from boardmood.functions.text import WHITESPACE_CLASS

WINDOW_DAYS = 7
TABLE_PREFIX = "articles"

# English abbreviations used in article headers.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Listing date, e.g. " 6/02". Padding, leading zeros and extra "/"-separated parts are ignored.
LISTING_DATE_PATTERN = rf"\A[{WHITESPACE_CLASS}]*0*(\d{{1,2}})[{WHITESPACE_CLASS}]*/[{WHITESPACE_CLASS}]*0*(\d{{1,2}})[{WHITESPACE_CLASS}]*(?:/|\z)"
# Strict month/day, e.g. "6/02".
MONTH_DAY_PATTERN = r"\A(\d{1,2})/(\d{1,2})\z"
# Article header timestamp, e.g. "Tue Jun  2 12:34:56 2026".
HEADER_TIME_PATTERN = rf"(?i)\A(?:{'|'.join(WEEKDAYS)}) +({'|'.join(MONTHS)}) +(\d\d?) +(\d\d?):(\d\d?):([0-5]?\d) +(?!0000)(\d{{4}})\z"
# Item feed timestamp, e.g. "2026-06-02 12:34:56".
ITEM_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _extract_int(text: Column, pattern: str, group: int) -> Column:
    return regexp_extract(text, pattern, group).try_cast("int")


def extract_month_day(
    text: Column, pattern: str = LISTING_DATE_PATTERN
) -> tuple[Column, Column]:
    """Extract the month and day from a date without a year. Both are null if the pattern does not match."""
    return _extract_int(text, pattern, 1), _extract_int(text, pattern, 2)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if it is invalid."""
    return try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0)).cast("date")


def nearest_date(month: Column, day: Column, anchor: Column) -> Column:
    """Resolve a month and day to the date nearest ``anchor``, in its year or an adjacent one. Ties pick the earlier."""
    candidates = [
        try_make_date(F.year(anchor) + offset, month, day) for offset in (-1, 0, 1)
    ]
    distance_structs = [
        when(
            candidate.isNotNull(),
            struct(
                F.abs(datediff(candidate, anchor)).alias("distance"),
                candidate.alias("date"),
            ),
        )
        for candidate in candidates
    ]
    return least(*distance_structs)["date"]


def parse_listing_date(
    text: Column, target_day: date, nearest_year: bool = False
) -> Column:
    """Parse a listing date using the target day's year, or optionally the nearest year to handle year boundaries."""
    month, day = extract_month_day(text)
    if nearest_year:
        return nearest_date(month, day, lit(target_day))
    return try_make_date(lit(target_day.year), month, day)


def parse_header_time(text: Column) -> Column:
    """Parse an article header timestamp, returning null if invalid. The weekday is not checked against the date."""
    month = find_in_set(
        lower(regexp_extract(text, HEADER_TIME_PATTERN, 1)), lit(",".join(MONTHS))
    )
    day, hour, minute, second, year = (
        _extract_int(text, HEADER_TIME_PATTERN, group) for group in range(2, 7)
    )
    return try_make_timestamp_ntz(year, month, day, hour, minute, second)


def parse_item_time(text: Column) -> Column:
    """Parse a timestamp in strict YYYY-MM-DD HH:MM:SS format, returning null if invalid."""
    return when(text.rlike(ITEM_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def day_table_name(day: Column, prefix: str = TABLE_PREFIX) -> Column:
    """Return the table name for a day, e.g. ``articles20260602``."""
    return concat(lit(prefix), replace(day.cast("string"), lit("-")))


def subtract_days(day: date, days: int) -> date:
    """Return the date ``days`` days before ``day``."""
    return day - timedelta(days=days)


def get_window_days(run_day: date, days: int = WINDOW_DAYS) -> list[date]:
    """Return the dates in the analysis window ending on the run day (inclusive), newest first."""
    return [subtract_days(run_day, offset) for offset in range(days)]
