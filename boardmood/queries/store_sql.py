"""DuckDB SQL equivalents of the queries in :mod:`boardmood.queries.store`."""

from boardmood.queries.common_sql import ARTICLE_COLUMNS, IN_WINDOW, RUN_DAY

_VALIDATED_ITEMS = r"""
SELECT DISTINCT *, CASE
    WHEN article_id IS NULL THEN 'null_id'
    WHEN length(article_id) > 50 THEN 'long_id'
    WHEN length(title) > 255 THEN 'long_title'
    WHEN length(author) > 100 THEN 'long_author'
    WHEN length(push_count) > 10 THEN 'long_push_count'
    WHEN date_text IS DISTINCT FROM strftime(try_strptime(date_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
         OR NOT regexp_matches(date_text, '^\d{4}') OR starts_with(date_text, '0000') THEN 'bad_time'
END AS reason FROM scraped_items
"""
_VERSIONS = f"""
SELECT *, try_cast(date_text AS TIMESTAMP) AS created_at, coalesce(created_at, scraped_at)::DATE AS table_day
FROM ({_VALIDATED_ITEMS}) WHERE reason IS NULL
"""
_TABLE_NAME = "'articles' || strftime(table_day, '%Y%m%d') AS table_name"

ITEM_VALIDATION_RESULTS = f"SELECT seq, article_id, reason IS NULL AS accepted, reason FROM ({_VALIDATED_ITEMS})"

REJECTIONS_BY_DAY = f"""
SELECT scrape_day, reason, count(*) AS n_items, count(*) / any_value(n_scraped) AS share
FROM (SELECT scraped_at::DATE AS scrape_day, reason, count(*) OVER (PARTITION BY scraped_at::DATE) AS n_scraped
      FROM ({_VALIDATED_ITEMS}))
WHERE reason IS NOT NULL GROUP BY scrape_day, reason
"""

RECOVERED_ITEMS = rf"""
WITH untimed AS (SELECT * FROM ({_VALIDATED_ITEMS}) WHERE reason = 'bad_time'),
options AS (
    SELECT seq, scraped_at, try_strptime((year(scraped_at) + shift) || '/' || date_text, '%Y/%m/%d') AS created_at
    FROM (SELECT *, unnest([-1, 0, 1]) AS shift FROM untimed) WHERE regexp_full_match(date_text, '\d\d?/\d\d?')
), nearest AS (
    SELECT seq, created_at FROM options WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY abs(created_at::DATE - scraped_at::DATE), created_at) = 1
)
SELECT seq, article_id, date_text, created_at IS NOT NULL AS recovered, created_at, created_at::DATE AS table_day
FROM untimed LEFT JOIN nearest USING (seq)
"""

MERGED_VERSIONS = f"""
WITH versions AS ({_VERSIONS}),
spans AS (
    SELECT table_day, article_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_versions
    FROM versions GROUP BY ALL
)
SELECT spans.table_day, spans.article_id, newest.title, oldest.author, oldest.created_at, newest.push_count,
       oldest.url, oldest.content, first_seq, last_seq, n_versions
FROM spans JOIN versions oldest ON oldest.seq = first_seq JOIN versions newest ON newest.seq = last_seq
"""

CHANGE_LOG = f"""
SELECT table_day, article_id, CASE
           WHEN kept.article_id IS NULL THEN 'inserted'
           WHEN kept.title IS DISTINCT FROM fed.title OR kept.push_count IS DISTINCT FROM fed.push_count THEN 'updated'
           ELSE 'unchanged'
       END AS outcome,
       kept.title AS old_title, fed.title AS new_title,
       kept.push_count AS old_push_count, fed.push_count AS new_push_count
FROM ({MERGED_VERSIONS}) fed LEFT JOIN daily_articles kept USING (table_day, article_id)
"""

REVISION_HISTORY = f"""
WITH sightings AS (
    SELECT table_day, article_id, title, push_count, seq, scraped_at FROM ({_VERSIONS})
    UNION ALL SELECT table_day, article_id, title, push_count, NULL, NULL FROM daily_articles
), openings AS (
    FROM sightings WINDOW in_order AS (PARTITION BY table_day, article_id ORDER BY seq NULLS FIRST)
    QUALIFY [title, push_count] IS DISTINCT FROM lag([title, push_count]) OVER in_order
)
SELECT table_day, article_id, row_number() OVER in_order AS revision, title, push_count, seq AS from_seq,
       lead(seq) OVER in_order AS to_seq, scraped_at AS seen_at
FROM openings WINDOW in_order AS (PARTITION BY table_day, article_id ORDER BY seq NULLS FIRST)
"""

FIRST_LOAD_BY_DAY = f"""
SELECT table_day, {_TABLE_NAME}, sum(n_versions)::BIGINT AS n_items, count(*) AS n_rows,
       count(*) - count(created_at) AS n_undated
FROM ({MERGED_VERSIONS}) GROUP BY ALL
"""

STORE_AFTER_LOAD = f"""
WITH fed AS ({MERGED_VERSIONS})
SELECT table_day, article_id, if(last_seq IS NULL, kept.title, fed.title) AS title, kept.author, kept.created_at,
       if(last_seq IS NULL, kept.push_count, fed.push_count) AS push_count, kept.url, kept.content
FROM daily_articles kept LEFT JOIN fed USING (table_day, article_id)
UNION ALL
SELECT {ARTICLE_COLUMNS} FROM fed ANTI JOIN daily_articles USING (table_day, article_id)
"""

RECENT_ARTICLES = f"SELECT {ARTICLE_COLUMNS} FROM daily_articles WHERE {IN_WINDOW}"

DAY_INVENTORY = f"""
WITH held AS (SELECT table_day, count(*) AS n FROM daily_articles GROUP BY ALL),
wanted AS (SELECT {RUN_DAY} - range::INT AS table_day FROM range(7))
SELECT table_day, {_TABLE_NAME}, n IS NOT NULL AS present, coalesce(n, 0) AS n_rows,
       ({RUN_DAY} - table_day)::INT AS age_days,
       CASE WHEN age_days < 0 THEN 'future' WHEN age_days < 7 THEN 'window' WHEN age_days = 7 THEN 'expiring'
            ELSE 'overdue' END AS status
FROM held FULL JOIN wanted USING (table_day)
"""


def _build_partition_counts_sql(drop_condition: str) -> str:
    return f"""
SELECT table_day, count(*) AS rows_before, if({drop_condition}, 0, count(*)) AS rows_after, {drop_condition} AS dropped
FROM daily_articles GROUP BY table_day
"""


PARTITION_COUNTS_AFTER_EXPIRY = _build_partition_counts_sql(
    f"table_day = {RUN_DAY} - 7"
)
PARTITION_COUNTS_AFTER_SWEEP = _build_partition_counts_sql(
    f"table_day <= {RUN_DAY} - 7"
)
