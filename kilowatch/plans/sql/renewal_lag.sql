SELECT feed, proveedor, count(*) AS renewal_count, count(*) FILTER (lag > 0) AS late_count,
       median(lag::DOUBLE) AS median_lag_days, max(lag)::INT AS max_lag_days
FROM (
    SELECT feed, proveedor, min(arrived_at)::DATE - start_date AS lag
    FROM lines WHERE start_date IS NOT NULL GROUP BY feed, proveedor, tariff, start_date
    QUALIFY start_date > min(start_date) OVER (PARTITION BY tariff)
)
GROUP BY feed, proveedor
