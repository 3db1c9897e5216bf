SELECT uploaded_at::DATE AS upload_day,
       CASE WHEN ends_with(path, '.xlsx') THEN 'xlsx' WHEN ends_with(path, '.csv') THEN 'csv' ELSE 'other' END AS kind,
       count(*) AS upload_count, sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (size_bytes = 0) AS empty_count
FROM uploads GROUP BY ALL
