SELECT feed, drop_date, count(*) AS line_count, count(*) FILTER (end_date <= DATE '2024-03-31') AS expired_count,
       count(*) - count(end_date) AS undated_count, min(end_date) FILTER (end_date > DATE '2024-03-31') AS next_expiry,
       CASE WHEN expired_count > 0 THEN 200 ELSE 204 END AS status_code
FROM current_lines GROUP BY feed, drop_date
