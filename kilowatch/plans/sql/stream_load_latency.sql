SELECT upload_id, uploads.feed, name_date AS drop_date, min(arrived_at) AS loaded_at,
       (epoch_us(min(arrived_at)) - epoch_us(uploaded_at)) // 1000000 AS wait_seconds
FROM uploads LEFT JOIN (SELECT DISTINCT feed, drop_date, arrived_at FROM rate_lines) loads
ON loads.feed = uploads.feed AND loads.drop_date = name_date
   AND arrived_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 24 HOUR
WHERE is_drop AND name_date IS NOT NULL GROUP BY upload_id, uploads.feed, name_date, uploaded_at
