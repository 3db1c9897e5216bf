"""DuckDB SQL reference implementations of the exact queries, run on views named after the tables.

Tests compare query results against these statements, which favour clear correctness over
performance. They assume that ids are unique.
"""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SUBSTRING_DEDUP = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
    FROM (SELECT doc_id, {_WORDS_EXPR} AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
), cuts AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
       CAST(count(*) FILTER (opens) AS INTEGER) AS n_cuts
FROM documents LEFT JOIN cuts USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding) AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

HEURISTIC_QUALITY_RULES = f"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS list FROM documents), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts
), triples AS (
    SELECT *, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS triple
    FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS repeats FROM triples
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated FROM judged
), counted AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0) AS word_chars, count(*) FILTER (repeated) AS n_repeat_words
    FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
), lines AS (
    SELECT doc_id, text, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\\x20\\x09-\\x0D]')) AS list FROM texts
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(list) - len(list_distinct(list)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted JOIN lines USING (doc_id)
"""

LICENSE_PHRASES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+') AS list FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) - 1 AS place FROM texts
), found AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER later = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER later = 'public' AND lead(word, 2) OVER later = 'license' THEN 'gpl'
    END AS label
    FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(list)) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

URL_RULE_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, r.verdict AS rule_verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
