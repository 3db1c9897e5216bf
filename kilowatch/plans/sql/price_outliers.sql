WITH priced AS (
    SELECT *, year(drop_date) AS year FROM lines WHERE kwh > 0 AND ctry_cd IS NOT NULL
),
medians AS (
    SELECT ctry_cd, year, list(kwh::DECIMAL(20, 6) ORDER BY kwh) AS sorted,
           (sorted[(count(*) + 1) // 2] + sorted[count(*) // 2 + 1]) * 0.5 AS middle
    FROM priced GROUP BY ctry_cd, year
)
SELECT line_id, feed, ctry_cd, kwh AS price, middle::DOUBLE AS peer_median,
       CASE WHEN kwh > 10 * middle THEN 'high' WHEN 10 * kwh < middle THEN 'low' END AS direction
FROM priced JOIN (SELECT ctry_cd, year, middle FROM medians) USING (ctry_cd, year) WHERE direction IS NOT NULL
