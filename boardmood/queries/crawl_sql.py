"""DuckDB SQL equivalents of the queries in :mod:`boardmood.queries.crawl` that need no HTML parsing."""

_FETCHES = """(
    SELECT 'listing' AS kind, * FROM listing_pages UNION ALL BY NAME SELECT 'article' AS kind, * FROM article_pages
)"""

SAVED_PAGES = f"""
WITH saved AS (
    SELECT kind, url, fetch_id, fetched_at, length(html) AS html_chars FROM {_FETCHES} WHERE html IS NOT NULL
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY kind, url)
), tried AS (
    SELECT kind, url, count(*) AS n_fetches, count(*) - count(html) AS n_failed FROM {_FETCHES} GROUP BY ALL
)
SELECT kind, url, fetch_id, fetched_at, html_chars, n_fetches, n_failed FROM tried LEFT JOIN saved USING (kind, url)
"""

URL_HOSTS = f"""
WITH authorities AS (
    SELECT DISTINCT url, regexp_extract(url, '^([^:/?#]+:)?//([^/?#]*)', 2) AS authority FROM {_FETCHES}
)
SELECT url, nullif(lower(regexp_replace(authority, '^.*@|:[0-9]*$', '', 'g')), '') AS host,
       coalesce(host = 'forum.example' OR ends_with(host, '.forum.example'), false) AS allowed
FROM authorities
"""
