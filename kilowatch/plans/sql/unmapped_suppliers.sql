SELECT proveedor, count(*) AS line_count, count(DISTINCT feed) AS feed_count, min(drop_date) AS first_drop,
       max(drop_date) AS last_drop, count(*) FILTER (line_id IN (SELECT line_id FROM current_lines)) AS current_lines
FROM lines WHERE short_name IS NULL GROUP BY proveedor
