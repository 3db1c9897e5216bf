WITH islands AS (
    SELECT statements.*, drop_no, (start_date, end_date, kwh, power, charge) AS state,
           drop_no - row_number() OVER (PARTITION BY tariff, state ORDER BY drop_no) AS island
    FROM statements JOIN loaded_drops USING (feed, drop_date)
),
runs AS (
    SELECT arg_min(line_id, drop_no) AS line_id, feed, proveedor, categoria, tipo_de_cargo, consumo, tariff, state, island,
           min(drop_date) AS valid_from, max(drop_no) + 1 AS drop_no, count(*) AS drop_count
    FROM islands GROUP BY ALL
)
SELECT line_id, feed, proveedor, categoria, tipo_de_cargo, consumo,
       (row_number() OVER (PARTITION BY tariff ORDER BY valid_from))::INT AS version,
       valid_from, drop_date AS valid_to, drop_count
FROM runs LEFT JOIN loaded_drops USING (feed, drop_no)
