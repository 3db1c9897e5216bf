WITH days AS (
    SELECT unnest(generate_series(min(arrived_at)::DATE, DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day FROM rate_lines
),
newest AS (
    SELECT day, feed, max(drop_date) AS drop_date FROM days JOIN loaded_drops ON arrived_at::DATE <= day GROUP BY ALL
),
stale AS (
    SELECT DISTINCT day, feed, drop_date FROM newest JOIN lines USING (feed, drop_date)
    WHERE arrived_at::DATE <= day AND end_date <= day
)
SELECT feed, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       count(DISTINCT drop_date) AS drop_count, max(day) = DATE '2024-03-31' AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INT AS episode FROM stale)
GROUP BY feed, episode
