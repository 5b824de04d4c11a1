"""Reference DuckDB SQL implementations of selected corpus jobs with their default parameters."""

LINE_DEDUP = r"""
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered),
judged AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS goes
    FROM lines),
cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS n,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS rest
    FROM judged GROUP BY doc_id)
SELECT doc_id, rest AS text, coalesce(n, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

# Computes only the license scan columns that cover the base phrases.
BASE_LICENSE_PHRASES = r"""
WITH files AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM files),
runs AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM numbered),
phrases(phrase, label) AS (VALUES ('under the mit license ', 'mit'),
    ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')),
found AS (SELECT doc_id, place, label FROM runs JOIN phrases ON starts_with(run, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM files LEFT JOIN found USING (doc_id) GROUP BY ALL
"""
