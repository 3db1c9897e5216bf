WITH unknown AS (
    SELECT proveedor, upper(regexp_replace(strip_accents(proveedor), '[^A-Za-z0-9]', '', 'g')) AS probe, count(*) AS line_count
    FROM lines WHERE proveedor IS NOT NULL AND short_name IS NULL GROUP BY proveedor
),
entries AS (
    SELECT *, upper(regexp_replace(strip_accents(full_name), '[^A-Za-z0-9]', '', 'g')) AS entry FROM supplier_aliases
)
SELECT proveedor, full_name, short_name, levenshtein(probe, entry)::INT AS distance, line_count
FROM unknown LEFT JOIN entries ON probe <> '' AND entry <> '' AND levenshtein(probe, entry) <= 2
QUALIFY row_number() OVER (PARTITION BY proveedor ORDER BY distance, full_name) = 1
