"""DuckDB SQL fragments shared by the comparison queries."""

WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TRIM_PATTERN = rf"\A[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+\z"

RUN_DAY = "DATE '2026-06-03'"
REPORT_TIME = "TIMESTAMP '2026-06-03 00:00:00'"
IN_WINDOW = f"table_day BETWEEN {RUN_DAY} - 6 AND {RUN_DAY}"
ARTICLE_COLUMNS = (
    "table_day, article_id, title, author, created_at, push_count, url, content"
)

TOKEN_LIST = rf"regexp_extract_all(regexp_replace(tokens, '[\[\]'',]', '', 'g'), '[^{WHITESPACE_CHARS}]+')"
POLAR_COUNTS = """count(*) FILTER (contains(sentiment_label, 'Positive')) AS n_positive,
       count(*) FILTER (contains(sentiment_label, 'Negative')) AS n_negative"""

STOP_WORDS = f"""
SELECT DISTINCT regexp_replace(line_text, '{TRIM_PATTERN}', '', 'g') AS word FROM stopword_lines WHERE word <> ''
"""
IS_TERM = f"NOT regexp_full_match(term, '[0-9]+') AND lower(term) NOT IN (SELECT lower(word) FROM ({STOP_WORDS}))"


def build_filtered_sql(relation: str) -> str:
    """Build a subquery that joins each saved filter to its matching rows in ``relation``."""
    return f"""(
    SELECT filter_id, kept.* FROM report_filters JOIN {relation} kept
    ON (range_days IS NULL OR created_at >= {REPORT_TIME} - to_days(range_days))
    AND (coalesce(keyword, '') = '' OR try(regexp_matches(title, keyword, 'i')))
)"""


FILTERED_ROWS = build_filtered_sql("report_snapshot")


def build_trend_sql(relation: str, by: str = "") -> str:
    """Build SQL that counts articles per day and label.

    ``by`` is an optional leading grouping column and must include its trailing comma.
    """
    return f"""
SELECT {by} created_at::DATE AS report_day, sentiment_label, count(*) AS n_articles
FROM {relation} WHERE created_at IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY ALL
"""


def build_top_terms_sql(counts_sql: str, by: str = "") -> str:
    """Build SQL that selects the top 80 terms from ``(term, n)`` counts, optionally partitioned by the column ``by``."""
    select_prefix, partition_clause = (
        (f"{by},", f"PARTITION BY {by}") if by else ("", "")
    )
    return f"""
SELECT {select_prefix} term, (row_number() OVER ({partition_clause} ORDER BY n DESC, term))::INT AS term_rank, n,
       n / max(n) OVER ({partition_clause}) AS weight
FROM ({counts_sql}) QUALIFY term_rank <= 80
"""
