WITH RECURSIVE sizes AS (
    SELECT feed, drop_date, count(*) AS line_count, count(DISTINCT tariff) AS tariff_count,
           2 * count(end_date) < count(*) AS dateless, count(*) FILTER (end_date <= DATE '2024-03-31') AS expired,
           row_number() OVER (PARTITION BY feed ORDER BY drop_date) AS drop_no
    FROM lines GROUP BY feed, drop_date
),
-- After each drop, the date and the number of tariffs of the feed's last accepted one.
served(feed, drop_no, serving_date, yardstick) AS (
    SELECT DISTINCT feed, 0::BIGINT, NULL::DATE, 0::BIGINT FROM sizes
    UNION ALL
    SELECT sizes.feed, sizes.drop_no,
           CASE WHEN dateless OR 2 * tariff_count < yardstick THEN serving_date ELSE drop_date END,
           CASE WHEN dateless OR 2 * tariff_count < yardstick THEN yardstick ELSE tariff_count END
    FROM served JOIN sizes ON sizes.feed = served.feed AND sizes.drop_no = served.drop_no + 1
)
SELECT feed, drop_date, line_count, tariff_count,
       CASE WHEN dateless THEN 'dateless' WHEN serving_date = drop_date THEN 'accepted' ELSE 'short' END AS verdict,
       serving_date,
       CASE WHEN drop_date = max(serving_date) OVER (PARTITION BY feed) THEN line_count ELSE 0 END AS published_lines,
       CASE WHEN drop_date = max(serving_date) OVER (PARTITION BY feed) THEN expired ELSE 0 END AS expired_lines
FROM sizes JOIN served USING (feed, drop_no)
