WITH RECURSIVE sets AS (
    SELECT feed, coalesce(list(DISTINCT proveedor) FILTER (proveedor IS NOT NULL), []) AS names,
           lag(names) OVER (PARTITION BY feed ORDER BY drop_date) AS names_before
    FROM rate_lines GROUP BY feed, drop_date
),
renames AS MATERIALIZED (
    SELECT feed, [name FOR name IN names_before IF NOT list_contains(names, name)] AS vanished,
           [name FOR name IN names IF NOT list_contains(names_before, name)] AS appeared
    FROM sets WHERE len(vanished) = 1 AND len(appeared) = 1
),
links AS (
    SELECT feed, vanished[1] AS a, appeared[1] AS b FROM renames UNION SELECT feed, appeared[1], vanished[1] FROM renames
),
spellings AS (
    SELECT feed, proveedor, max(drop_date) AS last_drop FROM rate_lines WHERE proveedor IS NOT NULL GROUP BY ALL
),
reach (feed, origin, proveedor) AS (
    SELECT feed, proveedor, proveedor FROM spellings
    UNION SELECT reach.feed, origin, b FROM reach JOIN links ON reach.feed = links.feed AND proveedor = a
)
SELECT feed, origin AS proveedor, max(last_drop) FILTER (reach.proveedor = origin) AS last_drop,
       first(reach.proveedor ORDER BY last_drop DESC, reach.proveedor) AS current_name, count(*) AS group_size
FROM reach JOIN spellings USING (feed, proveedor) GROUP BY feed, origin
