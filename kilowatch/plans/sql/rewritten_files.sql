SELECT path, count(*) AS upload_count, count(DISTINCT checksum) AS version_count,
       first(checksum ORDER BY uploaded_at, upload_id) AS first_checksum,
       last(checksum ORDER BY uploaded_at, upload_id) AS last_checksum,
       max(uploaded_at) FILTER (checksum <> checksum_before) AS last_change_at
FROM (
    SELECT *, lag(checksum) OVER (PARTITION BY path ORDER BY uploaded_at, upload_id) AS checksum_before
    FROM uploads WHERE checksum IS NOT NULL
)
GROUP BY path HAVING version_count > 1
