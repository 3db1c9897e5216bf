WITH RECURSIVE spellings AS (
    SELECT spelling, short_name, upper(regexp_replace(strip_accents(spelling), '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM (SELECT proveedor AS spelling FROM rate_lines WHERE proveedor IS NOT NULL UNION SELECT full_name FROM supplier_aliases)
    LEFT JOIN supplier_aliases ON spelling = full_name
),
links AS MATERIALIZED (
    SELECT a.spelling AS a, b.spelling AS b FROM spellings a JOIN spellings b
    ON a.short_name = b.short_name OR (a.folded <> '' AND b.folded <> '' AND levenshtein(a.folded, b.folded) <= 1)
),
reach (origin, spelling) AS (
    SELECT spelling, spelling FROM spellings UNION SELECT origin, b FROM reach JOIN links ON spelling = a
)
SELECT origin AS spelling, min(reach.spelling) AS cluster, count(*) AS cluster_size, min(short_name) AS short_name
FROM reach JOIN spellings USING (spelling) GROUP BY origin
