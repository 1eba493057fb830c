"""DuckDB SQL equivalents of the queries in :mod:`boardmood.queries.reports`."""

from boardmood.queries.analysis_sql import ANALYZED_STORE
from boardmood.queries.common_sql import (
    FILTERED_ROWS,
    POLAR_COUNTS,
    REPORT_TIME,
    build_trend_sql,
)
from boardmood.queries.terms_sql import build_word_cloud_sql

_DETAIL_COLUMNS = "created_at, title, sentiment_label, sentiment_score"
_NET_SENTIMENT = "(n_positive - n_negative) / n_articles AS net_sentiment"


def _build_label_shares_sql(relation: str) -> str:
    return f"""
SELECT sentiment_label, count(*) AS n_articles, count(*) / sum(count(*)) OVER () AS share
FROM {relation} WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label
"""


DAILY_TREND = build_trend_sql("report_snapshot")
LABEL_SHARES = _build_label_shares_sql("report_snapshot")
TREND_PER_FILTER = build_trend_sql(FILTERED_ROWS, by="filter_id,")

TITLE_MATCHES = f"""
SELECT row_id, {_DETAIL_COLUMNS} FROM report_snapshot
WHERE created_at >= {REPORT_TIME} - INTERVAL 30 DAY AND regexp_matches(title, 'zelvo|évorq', 'i')
"""

KPIS_BY_RANGE = f"""
SELECT time_range, count(row_id) AS n_total, {POLAR_COUNTS},
       n_positive / greatest(1, n_total) * 100 AS positive_pct, n_negative / greatest(1, n_total) * 100 AS negative_pct,
       printf('%.1f%%', positive_pct) AS positive_text, printf('-%.1f%%', negative_pct) AS negative_text
FROM (VALUES ('all', NULL), ('1d', 1), ('7d', 7), ('30d', 30)) ranges (time_range, days)
LEFT JOIN report_snapshot ON days IS NULL OR created_at >= {REPORT_TIME} - to_days(days) GROUP BY time_range
"""

TOP_CONFIDENCE_ARTICLES = """
SELECT created_at::DATE AS report_day, side,
       (row_number() OVER (PARTITION BY report_day, side ORDER BY sentiment_score DESC, row_id))::INT AS row_rank,
       row_id, title, url, sentiment_score
FROM report_snapshot JOIN (VALUES ('Positive'), ('Negative')) sides (side) ON contains(sentiment_label, side)
WHERE created_at IS NOT NULL AND NOT isnan(sentiment_score) QUALIFY row_rank <= 5
"""

ROLLING_SENTIMENT = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS report_day
    FROM report_snapshot
), windows AS (
    SELECT report_day, count(*) FILTER (created_at::DATE = report_day) AS n_articles, count(row_id) AS total_7d,
           {POLAR_COUNTS}
    FROM calendar LEFT JOIN report_snapshot ON created_at::DATE BETWEEN report_day - 6 AND report_day GROUP BY ALL
)
SELECT report_day, n_articles, total_7d, n_positive AS positive_7d, n_negative AS negative_7d,
       (n_positive - n_negative) / greatest(1, total_7d) AS net_7d
FROM windows
"""

AUTHOR_SENTIMENT = f"""
SELECT author, count(*) AS n_articles, {POLAR_COUNTS}, {_NET_SENTIMENT},
       count(DISTINCT created_at::DATE) AS active_days, max(created_at) AS last_posted_at
FROM report_snapshot WHERE author IS NOT NULL GROUP BY author
"""

CATEGORY_SENTIMENT = rf"""
SELECT regexp_extract(coalesce(title, ''), '(?s)\[(.*?)\]', 1) AS category, count(*) AS n_articles, {POLAR_COUNTS},
       {_NET_SENTIMENT}
FROM report_snapshot GROUP BY category
"""

VOTES_BY_SENTIMENT = """
WITH voted AS (
    SELECT *, CASE
        WHEN regexp_full_match(push_count, '[0-9][0-9]?') THEN push_count::INT WHEN push_count = '爆' THEN 100
        WHEN regexp_full_match(push_count, 'X[1-9]') THEN -10 * push_count[2]::INT WHEN push_count = 'XX' THEN -100
    END AS votes FROM report_snapshot WHERE created_at IS NOT NULL AND sentiment_label IS NOT NULL
)
SELECT created_at::DATE AS report_day, sentiment_label, count(*) AS n_articles,
       count(*) - count(votes) AS n_unreadable, coalesce(sum(votes), 0)::BIGINT AS net_votes
FROM voted GROUP BY ALL
"""

KPIS_PER_FILTER = f"""
SELECT filter_id, try(regexp_matches('', coalesce(keyword, ''))) IS NOT NULL AS keyword_valid,
       count(row_id) AS n_total, {POLAR_COUNTS},
       100 * n_positive / greatest(1, n_total) AS positive_pct, 100 * n_negative / greatest(1, n_total) AS negative_pct
FROM report_filters LEFT JOIN {FILTERED_ROWS} USING (filter_id) GROUP BY filter_id, keyword
"""

DETAIL_ROWS_PER_FILTER = f"""
SELECT filter_id, row_id, (row_number() OVER (PARTITION BY filter_id ORDER BY row_id))::INT AS row_rank, {_DETAIL_COLUMNS}
FROM {FILTERED_ROWS} QUALIFY row_rank <= 20
"""


def _build_panels_sql(kept: str, detail_key_expr: str) -> str:
    return f"""
WITH kept AS MATERIALIZED (
    {kept}
), cards AS (
    SELECT unnest(['total', 'positive', 'negative']) AS item, unnest([n_total, n_positive, n_negative]) AS n, n_total
    FROM (SELECT count(*) AS n_total, {POLAR_COUNTS} FROM kept)
)
SELECT 'kpi' AS panel, item, n, 100 * n / greatest(1, n_total) AS figure FROM cards
UNION ALL SELECT 'trend', report_day || '|' || sentiment_label, n_articles, NULL FROM ({build_trend_sql("kept")})
UNION ALL SELECT 'share', sentiment_label, n_articles, share FROM ({_build_label_shares_sql("kept")})
UNION ALL SELECT 'term', term, n, weight FROM ({build_word_cloud_sql("kept")})
UNION ALL SELECT 'detail', {detail_key_expr}, NULL, sentiment_score FROM (SELECT * FROM kept ORDER BY row_id LIMIT 20)
"""


DASHBOARD_PANELS = _build_panels_sql(
    f"SELECT * FROM report_snapshot WHERE created_at >= {REPORT_TIME} - INTERVAL 7 DAY AND title ILIKE '%zelvo%'",
    "row_id::VARCHAR",
)

ANALYZED_TABLE_PANELS = _build_panels_sql(
    f"""SELECT * REPLACE (array_to_string(tokens, ' ') AS tokens),
           row_number() OVER (ORDER BY table_day DESC, created_at DESC, article_id) AS row_id
    FROM ({ANALYZED_STORE}) WHERE created_at >= {REPORT_TIME} - INTERVAL 1 DAY""",
    "table_day || '|' || article_id",
)
