SELECT feed, pais, ctry_cd,
       CASE WHEN ctry_cd IS NULL THEN 'unmapped' WHEN ctry_cd <> upper(feed[:2]) THEN 'other_country' END AS problem,
       count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS feed_share, max(drop_date) AS last_drop
FROM lines GROUP BY feed, pais, ctry_cd QUALIFY problem IS NOT NULL
