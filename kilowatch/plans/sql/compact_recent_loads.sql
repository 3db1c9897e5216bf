SELECT CASE WHEN drop_date < DATE '2023-10-01' THEN 0 WHEN drop_date < DATE '2024-01-01' THEN 1 ELSE 2 END AS tier,
       count(*) AS line_count, count(*) - count(end_date) AS undated_count,
       min(end_date) AS first_end, max(end_date) AS last_end
FROM lines
GROUP BY tier
