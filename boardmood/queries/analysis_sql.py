"""DuckDB SQL equivalents of the queries in :mod:`boardmood.queries.analysis`."""

from boardmood.queries.common_sql import (
    ARTICLE_COLUMNS,
    IN_WINDOW,
    build_filtered_sql,
    build_trend_sql,
)
from boardmood.queries.store_sql import STORE_AFTER_LOAD
from boardmood.queries.text_sql import (
    DEFAULT_CLEANING_RULES,
    build_cleaning_stages_sql,
    build_tokens_sql,
)


def build_scored_sql(
    articles: str,
    rules: tuple[str, str] = DEFAULT_CLEANING_RULES,
    columns: str = ARTICLE_COLUMNS,
) -> str:
    """Build SQL that selects ``columns`` plus each article's cleaned ``content`` and cue-model label and score."""

    def count_cues_sql(effect: str) -> str:
        match_condition = "cue <> '' AND contains(substr(clean_content, 1, 300), cue)"
        return f"(SELECT count(*) FROM sentiment_cues WHERE effect = '{effect}' AND {match_condition})"

    return f"""
SELECT {columns}, clean_content,
       CASE WHEN clean_content = '' THEN 'NEUTRAL' WHEN fails > 0 THEN 'ERROR' WHEN p >= n THEN 'Positive'
            ELSE 'Negative' END AS sentiment_label,
       CASE WHEN clean_content = '' THEN 0.5 WHEN fails > 0 THEN 0.0
            ELSE (greatest(p, n) + 1) / (p + n + 2) END AS sentiment_score
FROM (SELECT *, {count_cues_sql("positive")} AS p, {count_cues_sql("negative")} AS n, {count_cues_sql("fail")} AS fails
      FROM ({build_cleaning_stages_sql(articles, rules)}))
"""


def _build_analyzed_sql(
    articles: str, rules: tuple[str, str] = DEFAULT_CLEANING_RULES
) -> str:
    return f"""
SELECT {ARTICLE_COLUMNS}, clean_content, tokens, sentiment_label, sentiment_score
FROM ({build_scored_sql(articles, rules)}) JOIN ({build_tokens_sql(articles, rules)}) USING (table_day, article_id)
"""


_SCORED = build_scored_sql("daily_articles")
_ANALYZED = _build_analyzed_sql("daily_articles")

ARTICLE_SENTIMENT = (
    f"SELECT table_day, article_id, sentiment_label, sentiment_score FROM ({_SCORED})"
)
WEEKLY_TREND = build_trend_sql(f"(SELECT * FROM ({_SCORED}) WHERE {IN_WINDOW})")
SCORE_PREVIEW = f"""
SELECT title, sentiment_label, sentiment_score FROM ({_SCORED}) WHERE {IN_WINDOW}
ORDER BY table_day DESC, article_id LIMIT 5
"""
ANALYZED_WINDOW = f"SELECT * FROM ({_ANALYZED}) WHERE {IN_WINDOW}"
ANALYZED_STORE = f"""
SELECT table_day, article_id, created_at, title, tokens, sentiment_label, sentiment_score FROM ({_ANALYZED})
"""

RELOADED_SNAPSHOT = f"""
SELECT * EXCLUDE (table_day) REPLACE (
    nullif(article_id, '') AS article_id, nullif(title, '') AS title, nullif(author, '') AS author,
    nullif(push_count, '') AS push_count, nullif(url, '') AS url, nullif(content, '') AS content
) FROM ({ANALYZED_WINDOW})
"""

ANALYZED_WINDOW_AFTER_LOAD = f"""
WITH loaded AS MATERIALIZED (SELECT * FROM ({STORE_AFTER_LOAD}) WHERE {IN_WINDOW})
SELECT table_day, article_id, now.title, now.push_count, tokens, sentiment_label, sentiment_score,
       earlier.article_id IS NULL AS newly_analyzed
FROM ({_build_analyzed_sql("loaded")}) now LEFT JOIN daily_articles earlier USING (table_day, article_id)
"""

_REVISED_RULES = (
    f"{DEFAULT_CLEANING_RULES[0]}|※編輯:|※ 編輯：",
    r"\x{4E00}-\x{9FFF}\x{20000}-\x{2A6DF}a-zA-Z0-9.%",
)
ANALYZED_UNDER_REVISED_RULES = f"""
SELECT table_day, article_id, now.clean_content, tokens, now.sentiment_label, now.sentiment_score,
       earlier.sentiment_label AS previous_label, now.clean_content <> earlier.clean_content AS text_changed,
       left(now.clean_content, 300) <> left(earlier.clean_content, 300) AS model_input_changed
FROM ({_build_analyzed_sql("daily_articles", _REVISED_RULES)}) now JOIN ({_SCORED}) earlier USING (table_day, article_id)
"""

TREND_PER_FILTER_AFTER_LOAD = f"""
WITH loaded AS MATERIALIZED ({STORE_AFTER_LOAD}), labelled AS MATERIALIZED ({build_scored_sql("loaded")})
{build_trend_sql(build_filtered_sql("labelled"), by="filter_id,")}
"""

CONFUSION_TABLE = f"""
WITH latest AS (
    SELECT * FROM article_labels QUALIFY label_id = max(label_id) OVER (PARTITION BY table_day, article_id)
)
SELECT hand_label, sentiment_label, count(*) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY hand_label) AS share, avg(sentiment_score) AS mean_score
FROM ({_SCORED}) JOIN latest USING (table_day, article_id)
WHERE hand_label IN ('Positive', 'Negative') GROUP BY hand_label, sentiment_label
"""
