WITH priced AS (
    SELECT feed, tariff, month, kwh::DOUBLE AS price FROM periods JOIN months ON month BETWEEN start_date AND end_date
    QUALIFY start_date = max(start_date) OVER (PARTITION BY tariff, month) AND kwh > 0
),
ratios AS (
    SELECT n.feed, n.month, n.price / o.price AS ratio
    FROM priced n JOIN priced o ON n.tariff = o.tariff AND n.month = o.month + INTERVAL 1 MONTH
)
SELECT feed, month, count(ratio) AS matched, coalesce(geomean(ratio), 1) AS link,
       100 * product(link) OVER (PARTITION BY feed ORDER BY month) AS price_index
FROM (SELECT DISTINCT feed, month FROM loaded_drops, months) LEFT JOIN ratios USING (feed, month)
GROUP BY feed, month
