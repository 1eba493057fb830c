"""Schemas for the input tables and the tables that the jobs maintain."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


def record(base: StructType | None = None, **columns: DataType) -> StructType:
    """Build a schema by appending nullable columns to the fields of ``base``, if given."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


START_URLS = record(start_url=STRING)
PAGES = record(fetch_id=BIGINT, url=STRING, html=STRING, fetched_at=LOCAL_TIME)
ITEM_FEED = record(
    seq=BIGINT,
    article_id=STRING,
    title=STRING,
    author=STRING,
    date_text=STRING,
    content=STRING,
    push_count=STRING,
    url=STRING,
    scraped_at=LOCAL_TIME,
)
QUARANTINE = record(ITEM_FEED, reason=STRING)

# An article id is unique only within its day.
ARTICLE_KEY = ["table_day", "article_id"]
ARTICLES = record(
    table_day=DATE,
    article_id=STRING,
    title=STRING,
    author=STRING,
    created_at=LOCAL_TIME,
    push_count=STRING,
    url=STRING,
    content=STRING,
)
# Maximum column lengths accepted by the store, in code points.
LENGTH_LIMITS = {"article_id": 50, "title": 255, "author": 100, "push_count": 10}
# Re-scraping an article updates the mutable columns; the immutable columns keep their values from the first scrape.
MUTABLE_COLUMNS = ["title", "push_count"]
IMMUTABLE_COLUMNS = ["author", "created_at", "url", "content"]

# The store also tracks which feed items supplied a row's immutable (first_seq) and mutable (last_seq) columns.
STORED_ARTICLES = record(ARTICLES, first_seq=BIGINT, last_seq=BIGINT)
# A change overwrites the immutable columns if it is earlier than the stored row, and the mutable ones if it is later.
ARTICLE_CHANGES = record(
    STORED_ARTICLES, is_earlier=BooleanType(), is_later=BooleanType()
)

ANALYZED_ARTICLES = record(
    ARTICLES,
    clean_content=STRING,
    tokens=ArrayType(STRING),
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
# Rows derived from an article body track its source item, since a late-arriving earlier item replaces the body.
ANALYZED_TABLE = record(ANALYZED_ARTICLES, first_seq=BIGINT)
BODY_KEY = [*ARTICLE_KEY, "first_seq"]
BODY_LABELS = record(
    table_day=DATE, article_id=STRING, first_seq=BIGINT, sentiment_label=STRING
)
# Numbered revisions of an article's title and push count. from_seq is the source item, or null if already stored.
OPENED_REVISIONS = record(
    table_day=DATE,
    article_id=STRING,
    number=BIGINT,
    title=STRING,
    push_count=STRING,
    from_seq=BIGINT,
    seen_at=LOCAL_TIME,
)
COMMENT_KEY = ["url", "position"]
SCORED_COMMENTS = record(
    url=STRING,
    position=IntegerType(),
    reader=STRING,
    text=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
REPORT_SNAPSHOT = record(
    row_id=BIGINT,
    article_id=STRING,
    title=STRING,
    author=STRING,
    created_at=LOCAL_TIME,
    push_count=STRING,
    url=STRING,
    tokens=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
REPORT_FILTERS = record(filter_id=BIGINT, range_days=IntegerType(), keyword=STRING)
ARTICLE_LABELS = record(
    label_id=BIGINT, article_id=STRING, table_day=DATE, hand_label=STRING
)
FILE_LINES = record(line_no=BIGINT, line_text=STRING)
WORD_FREQUENCIES = record(word=STRING, freq=BIGINT)
SENTIMENT_CUES = record(cue=STRING, effect=STRING)

INPUT_TABLES = {
    "start_urls": START_URLS,
    "listing_pages": PAGES,
    "article_pages": PAGES,
    "scraped_items": ITEM_FEED,
    "daily_articles": ARTICLES,
    "report_snapshot": REPORT_SNAPSHOT,
    "report_filters": REPORT_FILTERS,
    "article_labels": ARTICLE_LABELS,
    "dictionary_lines": FILE_LINES,
    "stopword_lines": FILE_LINES,
    "sentiment_cues": SENTIMENT_CUES,
}
