WITH days AS (
    SELECT range::DATE AS as_of FROM range(DATE '2022-04-01', DATE '2024-04-01', INTERVAL 1 DAY)
),
newest AS (
    SELECT as_of, feed, max(drop_date) AS drop_date FROM days JOIN loaded_drops ON arrived_at::DATE <= as_of GROUP BY ALL
),
snapshots AS (
    SELECT as_of, feed, end_date FROM newest JOIN lines USING (feed, drop_date) WHERE arrived_at::DATE <= as_of
)
SELECT as_of, count(DISTINCT feed) AS feed_count, count(feed) AS line_count,
       count(*) FILTER (end_date <= as_of) AS expired_count, count(feed) - count(end_date) AS undated_count,
       count(DISTINCT feed) FILTER (end_date <= as_of) AS stale_feeds,
       CASE WHEN stale_feeds > 0 THEN 200 ELSE 204 END AS status_code
FROM days LEFT JOIN snapshots USING (as_of) GROUP BY as_of
