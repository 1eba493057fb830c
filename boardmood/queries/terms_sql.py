"""DuckDB SQL equivalents of the queries in :mod:`boardmood.queries.terms`."""

from boardmood.queries.common_sql import (
    FILTERED_ROWS,
    IS_TERM,
    POLAR_COUNTS,
    REPORT_TIME,
    TOKEN_LIST,
    build_top_terms_sql,
)


def _build_term_occurrences_sql(source: str) -> str:
    return f"(SELECT * FROM (SELECT *, unnest({TOKEN_LIST}) AS term FROM {source}) WHERE {IS_TERM})"


def _build_term_counts_sql(source: str) -> str:
    return f"SELECT term, count(*) AS n FROM {_build_term_occurrences_sql(source)} GROUP BY ALL"


def _build_canonical_spellings_sql(counts_sql: str) -> str:
    """Build SQL that maps each term to its canonical spelling, reducing simple plurals whose singular also occurs."""
    return f"""
WITH counted AS ({counts_sql})
SELECT term, n, CASE
    WHEN lower(term) LIKE '%s' AND lower(term) NOT LIKE '%ss' AND lower(term)[:-2] IN (SELECT lower(term) FROM counted)
    THEN term[:-2] ELSE term
END AS spelling FROM counted
"""


def _build_normalized_terms_sql(counts_sql: str) -> str:
    return f"""
SELECT lower(spelling) AS term_key, first(spelling ORDER BY uses DESC, spelling) AS term, sum(uses)::BIGINT AS n
FROM (SELECT spelling, sum(n) AS uses FROM ({_build_canonical_spellings_sql(counts_sql)}) GROUP BY ALL) GROUP BY ALL
"""


def _build_collocations_sql(source: str) -> str:
    bigram_counts_sql = f"""
WITH tokens AS (
    SELECT row_id, unnest(words) AS term, generate_subscripts(words, 1) AS place
    FROM (SELECT row_id, {TOKEN_LIST} AS words FROM {source})
), words AS (
    SELECT row_id, place, if({IS_TERM}, term, NULL) AS word FROM tokens WHERE NOT regexp_full_match(term, '[0-9]+')
)
SELECT term, count(*) AS n
FROM (SELECT word || ' ' || lead(word) OVER (PARTITION BY row_id ORDER BY place) AS term FROM words)
WHERE term IS NOT NULL GROUP BY ALL
"""
    return f"""
WITH homes AS (
    SELECT DISTINCT lower(term) AS variant, lower(spelling) AS term_key,
           (sum(n) OVER (PARTITION BY lower(spelling)))::DOUBLE AS size, (sum(n) OVER ())::DOUBLE AS total
    FROM ({_build_canonical_spellings_sql(_build_term_counts_sql(source))})
), margins AS (
    SELECT pair.term AS phrase, n, one.term_key AS first_key, other.term_key AS second_key,
           one.size AS a, other.size AS b, one.total
    FROM ({_build_normalized_terms_sql(bigram_counts_sql)}) pair
    JOIN homes one ON one.variant = split_part(pair.term_key, ' ', 1)
    JOIN homes other ON other.variant = split_part(pair.term_key, ' ', 2)
    WHERE one.size < one.total AND other.size < one.total
), cells AS (
    SELECT *, unnest([n, a - n, b - n, total - a - b + n]) AS observed,
           unnest([a * b, a * (total - b), (total - a) * b, (total - a) * (total - b)]) / total AS expected
    FROM margins
)
SELECT phrase, n, 2 * sum(observed * ln(observed / expected)) AS score, first_key, second_key
FROM cells WHERE observed > 0 GROUP BY ALL HAVING score > 30
"""


def build_word_cloud_sql(source: str) -> str:
    """Build the word cloud query for a table or subquery of snapshot rows."""
    return build_top_terms_sql(f"""
WITH phrases AS ({_build_collocations_sql(source)}),
taken AS (
    SELECT term_key, sum(n) AS n FROM (SELECT unnest([first_key, second_key]) AS term_key, n FROM phrases) GROUP BY ALL
)
SELECT term, (words.n - coalesce(taken.n, 0))::BIGINT AS n
FROM ({_build_normalized_terms_sql(_build_term_counts_sql(source))}) words LEFT JOIN taken USING (term_key) WHERE words.n > coalesce(taken.n, 0)
UNION ALL SELECT phrase, n FROM phrases
""")


_OCCURRENCES = _build_term_occurrences_sql("report_snapshot")

TERM_FREQUENCIES = f"SELECT term, count(*) AS n, count(DISTINCT row_id) AS n_articles FROM {_OCCURRENCES} GROUP BY ALL"
TOP_TERMS = build_top_terms_sql(_build_term_counts_sql("report_snapshot"))
NORMALIZED_TERMS = _build_normalized_terms_sql(
    _build_term_counts_sql("report_snapshot")
)
COLLOCATIONS = (
    f"SELECT phrase, n, score FROM ({_build_collocations_sql('report_snapshot')})"
)
WORD_CLOUD = build_word_cloud_sql("report_snapshot")

TOP_TERMS_PER_FILTER = build_top_terms_sql(
    f"SELECT filter_id, term, count(*) AS n FROM {_build_term_occurrences_sql(FILTERED_ROWS)} GROUP BY ALL",
    by="filter_id",
)

WORD_CLOUD_PER_FILTER = f"""
WITH kept AS MATERIALIZED (SELECT filter_id, row_id, tokens FROM {FILTERED_ROWS})
SELECT saved.filter_id, cloud.* FROM report_filters saved,
LATERAL ({build_word_cloud_sql("(SELECT row_id, tokens FROM kept WHERE kept.filter_id = saved.filter_id)")}) cloud
"""

TERM_SENTIMENT = f"""
SELECT term, count(*) AS n_articles, {POLAR_COUNTS}, (n_positive - n_negative) / n_articles AS net_sentiment
FROM (SELECT DISTINCT row_id, sentiment_label, term FROM {_OCCURRENCES}) GROUP BY term
"""

TRENDING_TERMS = f"""
WITH counts AS (
    SELECT term, count(*) FILTER (created_at >= {REPORT_TIME} - INTERVAL 1 DAY) AS n_recent,
           count(*) - n_recent AS n_base
    FROM {_OCCURRENCES} WHERE created_at >= {REPORT_TIME} - INTERVAL 8 DAY GROUP BY term
), lifts AS (
    SELECT *, ((n_recent + 1) / (n_base + 1)) * ((sum(n_base) OVER () + 1) / (sum(n_recent) OVER () + 1)) AS lift
    FROM counts
)
SELECT term, (row_number() OVER (ORDER BY lift DESC, n_recent DESC, term))::INT AS term_rank, n_recent, n_base, lift
FROM lifts WHERE n_recent >= 5 QUALIFY term_rank <= 80
"""

EXACT_DAILY_DISTINCTS = f"""
SELECT report_day, n_articles, authors, coalesce(terms, 0) AS terms
FROM (SELECT created_at::DATE AS report_day, count(*) AS n_articles, count(DISTINCT author) AS authors
      FROM report_snapshot WHERE created_at IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT created_at::DATE AS report_day, count(DISTINCT term) AS terms FROM {_OCCURRENCES} GROUP BY ALL)
USING (report_day)
"""
