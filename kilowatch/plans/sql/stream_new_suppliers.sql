SELECT feed, proveedor, line_id, drop_date, arrived_at AS first_seen_at
FROM lines WHERE proveedor IS NOT NULL AND short_name IS NULL
QUALIFY row_number() OVER (PARTITION BY feed, proveedor ORDER BY arrived_at, line_id) = 1
