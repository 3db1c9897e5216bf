WITH tariffs AS (
    SELECT feed, max(end_date) AS end_date, count(*) OVER (PARTITION BY feed) AS feed_tariffs
    FROM current_lines GROUP BY feed, tariff
)
SELECT feed, end_date, count(*) AS tariff_count,
       (sum(count(*)) OVER (PARTITION BY feed ORDER BY end_date))::BIGINT AS running_count,
       running_count / feed_tariffs AS running_share
FROM tariffs WHERE end_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' GROUP BY feed, end_date, feed_tariffs
