WITH days AS (
    SELECT feed, name_date, name_date - lag(name_date) OVER (PARTITION BY feed ORDER BY name_date) AS gap
    FROM (SELECT DISTINCT feed, name_date FROM files WHERE is_drop AND name_date <= DATE '2024-03-31')
)
SELECT feed, count(name_date) AS drop_dates, max(name_date) AS last_drop_date,
       (DATE '2024-03-31' - max(name_date))::INT AS age_days, median(gap::DOUBLE) AS median_gap_days,
       drop_dates = 0 OR coalesce(age_days > 2 * median_gap_days, false) AS overdue
FROM feeds LEFT JOIN days USING (feed) GROUP BY feed
