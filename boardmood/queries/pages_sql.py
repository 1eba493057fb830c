"""DuckDB SQL equivalents of the queries in :mod:`boardmood.queries.crawl` that parse HTML.

Nesting depth is derived from a running count of start and end tags, which assumes that pages have balanced tags
or are simply truncated.
"""

from boardmood.queries.analysis_sql import build_scored_sql
from boardmood.queries.common_sql import TRIM_PATTERN, RUN_DAY
from boardmood.queries.crawl_sql import SAVED_PAGES, URL_HOSTS

_TAG_CONTENT_PATTERN = """(?:[^>"'']|"[^"]*(?:"|$)|''[^'']*(?:''|$))"""
_TOKEN_PATTERN = (
    r"(?is)<!--.*?(-->|$)|<script.*?(</script>|$)|<style.*?(</style>|$)|<title.*?(</title>|$)"
    rf"|<[a-z/!]{_TAG_CONTENT_PATTERN}*(>|$)|([^<]|<[^a-z/!<]|<$)+"
)
_ENTITIES = (
    """MAP {'&amp': '&', '&lt': '<', '&gt': '>', '&quot': '"', '&nbsp': chr(160)}"""
)
_LEAF_TAGS = "'', 'br', 'hr', 'img', 'link', 'meta', 'script', 'style', 'title'"


def _decode_entities_sql(text: str) -> str:
    return f"""array_to_string([CASE
        WHEN regexp_full_match(part, '&#[0-9]+;?') THEN chr(trim(part, '&#;')::INT)
        WHEN regexp_full_match(part, '(?i)&#x[0-9a-f]+;?') THEN chr(('0' || trim(part, '&#;'))::INT)
        ELSE coalesce({_ENTITIES}[rtrim(part, ';')], part)
    END FOR part IN regexp_extract_all({text}, '&#?[0-9a-zA-Z]*;?|[^&]+')], '')"""


def _attribute_sql(name: str) -> str:
    return rf"""trim(regexp_extract_all(token, '(?i)^{_TAG_CONTENT_PATTERN}*?\s{name}=("[^"]*"|''[^'']*''|[^\s>]*)', 1)[1], '"''')"""


def _resolve_url_sql(page_url: str, href: str) -> str:
    absolute_url = f"""CASE
        WHEN regexp_matches({href}, '^[a-zA-Z]+:') THEN ''
        WHEN starts_with({href}, '//') THEN regexp_extract({page_url}, '^[a-zA-Z]+:')
        WHEN starts_with({href}, '/') THEN regexp_extract({page_url}, '^[a-zA-Z]+://[^/?#]*')
        WHEN starts_with({href}, '?') THEN regexp_extract({page_url}, '^[^?#]*')
        ELSE regexp_extract({page_url}, '^[^?#]*/')
    END || nullif({href}, '')"""
    remove_dot_segment = r"regexp_replace(url, '([^/])/[^/]+/\.\./|/\./', '\1/')"
    return f"list_reduce(string_split({href}, '/'), lambda url, segment: {remove_dot_segment}, {absolute_url})"


def _node_ctes_sql(pages_table: str) -> str:
    """Build a ``WITH`` clause that parses the HTML in ``pages_table`` into the ``elements`` and ``texts`` CTEs."""
    return f"""
WITH tokens AS (
    SELECT fetch_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS pos
    FROM (SELECT fetch_id, regexp_extract_all(html, '{_TOKEN_PATTERN}') AS parts FROM {pages_table})
), stepped AS (
    SELECT *, lower(regexp_extract(token, '(?s)^<([a-zA-Z0-9]+).*>$', 1)) AS tag,
           CASE WHEN starts_with(token, '</') THEN -1 WHEN tag IN ({_LEAF_TAGS}) THEN 0 ELSE 1 END AS step
    FROM tokens
), nodes AS MATERIALIZED (
    SELECT *, (sum(step) OVER (PARTITION BY fetch_id ORDER BY pos) - step)::INT AS depth FROM stepped
), placed AS MATERIALIZED (
    SELECT node.*, opening.pos AS parent
    FROM nodes node ASOF LEFT JOIN (FROM nodes WHERE step = 1) opening
    ON node.fetch_id = opening.fetch_id AND node.depth = opening.depth + 1 AND node.pos > opening.pos
), elements AS MATERIALIZED (
    SELECT fetch_id, pos, tag, last, {_attribute_sql("id")} AS id, {_decode_entities_sql(_attribute_sql("href"))} AS href,
           list_concat([tag || '.' || name FOR name IN string_split({_attribute_sql("class")}, ' ')], [tag, '#' || id])
           AS names,
           row_number() OVER (PARTITION BY fetch_id, parent ORDER BY pos) AS child_number
    FROM (
        SELECT node.*, if(node.step = 0, node.pos, coalesce(closing.pos, 2147483647)) AS last
        FROM (FROM placed WHERE tag <> '') node ASOF LEFT JOIN (FROM nodes WHERE step = -1) closing
        ON node.fetch_id = closing.fetch_id AND node.depth + 1 = closing.depth AND node.pos < closing.pos
    )
), texts AS MATERIALIZED (
    SELECT fetch_id, pos, parent, {_decode_entities_sql("token")} AS value
    FROM placed WHERE NOT regexp_matches(token, '^<[a-zA-Z/!]')
)"""


def _select_elements_sql(selector: str) -> str:
    return f"(FROM elements WHERE list_contains(names, '{selector}'))"


def _is_descendant_sql(descendant: str, ancestor: str) -> str:
    return f"{descendant}.fetch_id = {ancestor}.fetch_id AND {descendant}.pos > {ancestor}.pos AND {descendant}.pos <= {ancestor}.last"


def _first_text_sql(*selectors: str) -> str:
    """Build a subquery for the first text node directly inside an element matching the last selector.

    The selectors form a descendant chain, scoped to the outer query's ``block`` element.
    """
    tables = [
        f"{_select_elements_sql(selector)} step{i}"
        for i, selector in enumerate(selectors)
    ]
    descendant_conditions = [
        _is_descendant_sql(f"step{i}", f"step{i - 1}" if i else "block")
        for i in range(len(selectors))
    ]
    parent_condition = f"texts.fetch_id = block.fetch_id AND texts.parent = step{len(selectors) - 1}.pos"
    return f"(SELECT arg_min(value, texts.pos) FROM texts, {', '.join(tables)} WHERE {' AND '.join([parent_condition, *descendant_conditions])})"


LISTING_ENTRIES = f"""{_node_ctes_sql("listing_pages")}, links AS (
    SELECT block.fetch_id, block.pos AS entry, link.pos, link.last, link.href
    FROM {_select_elements_sql("div.r-ent")} block, {_select_elements_sql("div.title")} title, {_select_elements_sql("a")} link
    WHERE {_is_descendant_sql("title", "block")} AND {_is_descendant_sql("link", "title")}
    QUALIFY row_number() OVER (PARTITION BY block.fetch_id, block.pos ORDER BY link.pos) = 1
), entries AS (
    SELECT block.fetch_id, block.pos, links.href, page.url AS page_url,
           (SELECT arg_min(value, texts.pos) FROM texts WHERE {_is_descendant_sql("texts", "links")}) AS title,
           {_first_text_sql("div.meta", "div.author")} AS author, {_first_text_sql("div.meta", "div.date")} AS list_date,
           coalesce({_first_text_sql("div.nrec", "span")}, '0') AS push_count
    FROM {_select_elements_sql("div.r-ent")} block JOIN listing_pages page USING (fetch_id)
    LEFT JOIN links ON links.fetch_id = block.fetch_id AND links.entry = block.pos
)
SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY entries.pos) - 1)::INT AS pos, title, url,
       replace(regexp_extract(url, '[^/]*$'), '.html', '') AS article_id, author, list_date, push_count
FROM (SELECT *, {_resolve_url_sql("page_url", "href")} AS url FROM entries) entries
"""

OLDER_LINKS = f"""{_node_ctes_sql("listing_pages")}, buttons AS (
    SELECT link.fetch_id, arg_min(link.href, link.pos) AS href
    FROM {_select_elements_sql("div.btn-group-paging")} paging, {_select_elements_sql("a")} link
    WHERE {_is_descendant_sql("link", "paging")} AND link.child_number = 2 AND link.href IS NOT NULL GROUP BY ALL
)
SELECT fetch_id, page_url, {_resolve_url_sql("page_url", "href")} AS older_url
FROM (SELECT fetch_id, url AS page_url FROM listing_pages) LEFT JOIN buttons USING (fetch_id)
"""

_HEADER_TIME_PATTERN = (
    r"(?i)(mon|tue|wed|thu|fri|sat|sun) +[a-z]{3} +\d\d? +\d\d?:\d\d?:[0-5]?\d +\d{4}"
)
ARTICLE_HEADERS = f"""{_node_ctes_sql("article_pages")}, headers AS (
    SELECT texts.fetch_id, list(value ORDER BY texts.pos) AS found
    FROM texts JOIN {_select_elements_sql("span.article-meta-value")} span ON texts.fetch_id = span.fetch_id AND parent = span.pos
    GROUP BY ALL
)
SELECT fetch_id, coalesce(found, []) AS meta_values, CASE WHEN regexp_full_match(found[4], '{_HEADER_TIME_PATTERN}')
       THEN try_strptime(trim(found[4][4:]), '%b %d %H:%M:%S %Y') END AS header_time
FROM article_pages LEFT JOIN headers USING (fetch_id)
"""

ARTICLE_BODIES = f"""{_node_ctes_sql("article_pages")}, bodies AS (
    SELECT fetch_id, string_agg(value, '' ORDER BY pos) AS body
    FROM texts JOIN (SELECT fetch_id, min(pos) AS parent FROM elements WHERE id = 'main-content' GROUP BY ALL)
    USING (fetch_id, parent) GROUP BY ALL
)
SELECT fetch_id, url, if(html IS NULL, NULL, regexp_replace(coalesce(body, ''), '{TRIM_PATTERN}', '', 'g')) AS content
FROM article_pages LEFT JOIN bodies USING (fetch_id)
"""

_IS_ALLOWED = f"url IN (SELECT url FROM ({URL_HOSTS}) WHERE allowed)"
_SAVED_ARTICLES = f"(SELECT url, fetch_id FROM ({SAVED_PAGES}) WHERE kind = 'article' AND fetch_id IS NOT NULL)"
_ALLOWED_DOMAIN_PATTERN = (
    r"(?i)^([^:/?#]+:)?//([^/?#]*@)?([^:/?#@]*\.)?forum\.example(:[0-9]*)?([/?#]|$)"
)

TARGET_DAY_REQUESTS = f"""
SELECT url, article_id, title, author, regexp_replace(list_date, '{TRIM_PATTERN}', '', 'g') AS list_date, push_count,
       count(*) OVER (PARTITION BY url) AS n_listings
FROM ({LISTING_ENTRIES}) entry
WHERE fetch_id IN (SELECT fetch_id FROM ({SAVED_PAGES}) WHERE kind = 'listing') AND regexp_matches(url, '{_ALLOWED_DOMAIN_PATTERN}')
  AND [ltrim(regexp_replace(part, '{TRIM_PATTERN}', '', 'g'), '0') FOR part IN string_split(entry.list_date, '/')[:2]]
      = [month({RUN_DAY} - 1)::VARCHAR, day({RUN_DAY} - 1)::VARCHAR]
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id, pos) = 1
"""

ASSEMBLED_ITEMS = f"""
SELECT url, fetch_id, article_id, title, author, coalesce(header_time::VARCHAR, list_date) AS date_text, content,
       push_count
FROM ({TARGET_DAY_REQUESTS}) JOIN {_SAVED_ARTICLES} USING (url)
JOIN ({ARTICLE_BODIES}) USING (url, fetch_id) JOIN ({ARTICLE_HEADERS}) USING (fetch_id)
"""

READER_COMMENTS = f"""{_node_ctes_sql("article_pages")}, comments AS (
    SELECT fetch_id, pos, {_first_text_sql("span.who")} AS reader, {_first_text_sql("span.says")} AS text
    FROM {_select_elements_sql("div.push")} block
    WHERE EXISTS (FROM elements body WHERE body.id = 'main-content' AND {_is_descendant_sql("block", "body")})
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY pos) - 1)::INT AS position, coalesce(reader, '') AS reader,
       coalesce(text, '') AS text
FROM comments JOIN {_SAVED_ARTICLES} USING (fetch_id) WHERE {_IS_ALLOWED}
"""

READER_REACTIONS = f"""
WITH pages AS MATERIALIZED (FROM ({ARTICLE_BODIES}) JOIN {_SAVED_ARTICLES} USING (url, fetch_id) WHERE {_IS_ALLOWED}),
said AS MATERIALIZED (SELECT url, reader, text AS content FROM ({READER_COMMENTS}))
SELECT url, article.sentiment_label AS article_label, count(reader) AS n_comments,
       count(DISTINCT nullif(reader, '')) AS n_readers,
       count(*) FILTER (comment.sentiment_label = 'Positive') AS n_positive,
       count(*) FILTER (comment.sentiment_label = 'Negative') AS n_negative,
       (n_positive - n_negative) / greatest(1, n_comments) AS net_sentiment
FROM ({build_scored_sql("pages", columns="url")}) article LEFT JOIN ({build_scored_sql("said", columns="url, reader")}) comment USING (url)
GROUP BY url, article_label
"""


def _coverage_sql(kind: str, selectors: dict[str, str]) -> str:
    saved_pages_sql = f"(SELECT fetch_id FROM ({SAVED_PAGES}) WHERE kind = '{kind}' AND fetch_id IS NOT NULL)"
    count_queries = []
    for field, selector in selectors.items():
        matches_sql = _select_elements_sql(selector.split()[0])
        for descendant_selector in selector.split()[1:]:
            matches_sql = f"(FROM {_select_elements_sql(descendant_selector)} own SEMI JOIN {matches_sql} around ON {_is_descendant_sql('own', 'around')})"
        count_queries.append(f"""
SELECT '{field}' AS field, count(DISTINCT fetch_id) AS n_pages,
       count(DISTINCT fetch_id) FILTER (pos IS NOT NULL) AS n_pages_with, count(pos) AS n_elements
FROM {saved_pages_sql} LEFT JOIN {matches_sql} USING (fetch_id)""")
    return f"({_node_ctes_sql(f'{kind}_pages')} {' UNION ALL '.join(count_queries)})"


_LISTING_FIELDS = {
    "entry": "div.r-ent",
    "entry_link": "div.r-ent div.title a",
    "entry_author": "div.r-ent div.meta div.author",
    "entry_date": "div.r-ent div.meta div.date",
    "entry_badge": "div.r-ent div.nrec span",
    "paging_link": "div.btn-group-paging a",
}
_ARTICLE_FIELDS = {
    "header_value": "span.article-meta-value",
    "body": "#main-content",
    "comment": "#main-content div.push",
    "comment_reader": "#main-content div.push span.who",
    "comment_text": "#main-content div.push span.says",
}
LAYOUT_COVERAGE = f"{_coverage_sql('listing', _LISTING_FIELDS)} UNION ALL {_coverage_sql('article', _ARTICLE_FIELDS)}"
