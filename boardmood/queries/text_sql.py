"""DuckDB SQL equivalents of the queries in :mod:`boardmood.queries.text`."""

from boardmood.queries.common_sql import (
    IS_TERM,
    TRIM_PATTERN,
    WHITESPACE_CHARS,
    build_top_terms_sql,
)

DICTIONARY = f"""
SELECT fields[1] AS word, CASE WHEN regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN fields[2]::BIGINT END AS freq
FROM (SELECT line_no, regexp_extract_all(line_text, '[^{WHITESPACE_CHARS}]+') AS fields FROM dictionary_lines)
WHERE len(fields) > 0 QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[1])
"""

# A regex for the system line markers, and the allowed characters as a regex character class without brackets.
DEFAULT_CLEANING_RULES = "※ (?:發信站|文章網址|編輯):", r"\x{4E00}-\x{9FA5}a-zA-Z0-9"


def build_cleaning_stages_sql(
    articles: str, rules: tuple[str, str] = DEFAULT_CLEANING_RULES
) -> str:
    """Build SQL that adds a column for the output of each cleaning stage, ending with ``clean_content``."""
    marker_pattern, allowed_chars = rules
    return rf"""
WITH lined AS (SELECT *, string_split(coalesce(content, ''), chr(10)) AS lines FROM {articles}),
trimmed AS (SELECT *, [regexp_replace(line, '{TRIM_PATTERN}', '', 'g') FOR line IN lines] AS bare FROM lined),
separated AS (
    SELECT *, list_max([
        i FOR i IN range(greatest(2, len(bare) - 13), len(bare) + 1)
        IF (bare[i] = '--' OR starts_with(bare[i], '-- ')) AND array_to_string(bare[i + 1:], '') <> ''
    ]) AS separator FROM trimmed
), signed AS (
    SELECT * EXCLUDE (lines, bare, separator),
           array_to_string(lines[:coalesce(separator - 1, len(lines))], chr(10)) AS body,
           array_to_string(lines[separator:], chr(10)) AS signature
    FROM separated
)
SELECT *, regexp_replace(body, '(?:{marker_pattern})[^\n]*', '', 'g') AS no_notes,
       regexp_replace(no_notes, '(\A|\n)>[^\n]*', '', 'g') AS no_quotes,
       regexp_replace(no_quotes, '(https?://|www\.)[^{WHITESPACE_CHARS}]+', '', 'g') AS no_links,
       regexp_replace(no_links, '[^{allowed_chars}{WHITESPACE_CHARS}]', '', 'g') AS no_symbols,
       regexp_replace(no_symbols, '{TRIM_PATTERN}', '', 'g') AS clean_content
FROM signed
"""


def _build_longest_match_sql(
    articles: str, rules: tuple[str, str] = DEFAULT_CLEANING_RULES
) -> str:
    """Build SQL listing each token the longest-match scan matches or skips, by whitespace-delimited chunk and position."""
    return f"""
WITH RECURSIVE words AS ({DICTIONARY}),
stretches AS (
    SELECT table_day, article_id, unnest(parts) AS stretch, generate_subscripts(parts, 1) AS stretch_no
    FROM (SELECT *, regexp_extract_all(clean_content, '[^{WHITESPACE_CHARS}]+') AS parts
          FROM ({build_cleaning_stages_sql(articles, rules)}))
), places AS (
    SELECT stretch, unnest(range(1, length(stretch) + 1)) AS place FROM (SELECT DISTINCT stretch FROM stretches)
), longest AS (
    SELECT stretch, place, arg_max(word, length(word)) AS word
    FROM (SELECT *, unnest((SELECT list(DISTINCT length(word)) FROM words)) AS size FROM places)
    JOIN words ON word = substr(stretch, place, size) GROUP BY ALL
), steps AS MATERIALIZED (
    SELECT stretch, place, coalesce(word, nullif(regexp_extract(substr(stretch, place), '^[A-Za-z0-9]+'), '')) AS taken
    FROM places LEFT JOIN longest USING (stretch, place)
), scan AS (
    SELECT * FROM steps WHERE place = 1
    UNION ALL
    SELECT steps.* FROM scan JOIN steps
    ON steps.stretch = scan.stretch AND steps.place = scan.place + coalesce(length(scan.taken), 1)
)
SELECT * FROM stretches JOIN scan USING (stretch)
"""


def build_tokens_sql(
    articles: str, rules: tuple[str, str] = DEFAULT_CLEANING_RULES
) -> str:
    """Build SQL that returns the longest-match tokens of each article."""
    return f"""
SELECT table_day, article_id, coalesce(tokens, []) AS tokens
FROM {articles} LEFT JOIN (
    SELECT table_day, article_id, list(taken ORDER BY stretch_no, place) AS tokens
    FROM ({_build_longest_match_sql(articles, rules)}) WHERE length(taken) >= 2 GROUP BY ALL
) USING (table_day, article_id)
"""


_CLEANING_STAGES = build_cleaning_stages_sql("daily_articles")

BODIES_AND_SIGNATURES = (
    f"SELECT table_day, article_id, body, signature FROM ({_CLEANING_STAGES})"
)
CLEAN_ARTICLES = (
    f"SELECT table_day, article_id, clean_content FROM ({_CLEANING_STAGES})"
)
ARTICLE_TOKENS = build_tokens_sql("daily_articles")

CLEANING_STATS = f"""
SELECT table_day, count(*) AS n_articles, count(signature) AS n_signature,
       count(*) FILTER (no_notes <> body) AS n_system_line, count(*) FILTER (no_quotes <> no_notes) AS n_quote,
       count(*) FILTER (no_links <> no_quotes) AS n_link, count(*) FILTER (no_symbols <> no_links) AS n_symbol,
       count(*) FILTER (clean_content = '') AS n_empty,
       sum(length(coalesce(content, '')))::BIGINT AS chars_before, sum(length(clean_content))::BIGINT AS chars_after
FROM ({_CLEANING_STAGES}) GROUP BY ALL
"""

DICTIONARY_CANDIDATES = rf"""
WITH skipped AS (
    SELECT *, place - row_number() OVER (PARTITION BY table_day, article_id, stretch_no ORDER BY place) AS gap_no
    FROM ({_build_longest_match_sql("daily_articles")})
    WHERE taken IS NULL AND regexp_full_match(stretch[place], '[\x{{4E00}}-\x{{9FA5}}]')
), gaps AS (
    SELECT table_day, article_id, string_agg(stretch[place], '' ORDER BY place) AS candidate
    FROM skipped GROUP BY table_day, article_id, stretch_no, gap_no
)
SELECT candidate, count(*) AS n, count(DISTINCT (table_day, article_id)) AS n_articles
FROM gaps WHERE length(candidate) BETWEEN 2 AND 4 GROUP BY ALL HAVING n_articles >= 5
"""

TOP_TERMS_BY_DAY = build_top_terms_sql(
    f"""SELECT table_day, term, count(*) AS n FROM (SELECT table_day, unnest(tokens) AS term FROM ({ARTICLE_TOKENS}))
    WHERE {IS_TERM} GROUP BY ALL""",
    by="table_day",
)
