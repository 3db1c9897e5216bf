SELECT feed, drop_date, count(path) AS file_count, count(DISTINCT arrived_at) AS load_count,
       count(arrived_at) AS line_count,
       CASE WHEN line_count = 0 THEN 'not_loaded' WHEN file_count = 0 THEN 'not_logged'
            WHEN load_count > 1 THEN 'loaded_twice' ELSE 'ok' END AS status
FROM (
    SELECT feed, name_date AS drop_date, path FROM files WHERE is_drop AND name_date IS NOT NULL
    UNION ALL BY NAME SELECT feed, drop_date, arrived_at FROM rate_lines
)
GROUP BY feed, drop_date
