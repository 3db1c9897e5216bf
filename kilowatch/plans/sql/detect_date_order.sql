WITH cells AS (
    SELECT feed, drop_date, text, regexp_extract(text, '^[ \t]*(\d{1,2}/\d{1,2}/\d{4})(\D|$)', 1) AS day,
           day NOT LIKE '%/0000' AND try_strptime(day, '%m/%d/%Y') IS NOT NULL AS by_month,
           day NOT LIKE '%/0000' AND try_strptime(day, '%d/%m/%Y') IS NOT NULL AS by_day
    FROM (SELECT feed, drop_date, unnest([fecha_de_reporte, inicio_tarifa, fin_tarifa]) AS text FROM rate_lines)
)
SELECT feed, drop_date,
       count(*) FILTER (by_month AND NOT by_day) AS month_only, count(*) FILTER (by_day AND NOT by_month) AS day_only,
       count(*) FILTER (by_month AND by_day) AS either_way, count(text) FILTER (NOT by_month AND NOT by_day) AS other_cells,
       CASE WHEN month_only > 0 AND day_only > 0 THEN 'mixed' WHEN month_only > 0 THEN 'month_first'
            WHEN day_only > 0 THEN 'day_first' ELSE 'unknown' END AS date_order
FROM cells GROUP BY feed, drop_date
