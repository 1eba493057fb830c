"""DuckDB statements of the corpus queries that SQL can state. The tests compare the two."""

# Counts each length of phrase by itself, where the query rolls up the longest windows.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), placed AS (
    SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT lang, row_number() OVER () AS piece, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), starts AS (
    SELECT lang, list(word) OVER (PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
    FROM placed
), counts AS (
    SELECT lang, words[1:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS size FROM starts)
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) >= 2 AND f >= 30
), weakest AS (
    SELECT cuts.lang, cuts.words, a, head.f AS l, tail.f AS r,
           (2000000 * a::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) AS cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
), inner_parts AS (
    SELECT lang, a, len(words) AS size, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS words
    FROM candidates
), whole AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score
    FROM weakest
    WHERE NOT EXISTS (
        FROM inner_parts AS longer
        WHERE longer.lang = weakest.lang AND longer.words = weakest.words AND longer.size > len(weakest.words)
          AND 100 * longer.a::HUGEINT >= 80 * weakest.a::HUGEINT
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM whole JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
