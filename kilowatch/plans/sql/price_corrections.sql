WITH stated AS (
    SELECT * FROM lines WHERE start_date <= end_date AND kwh > 0
    QUALIFY row_number() OVER (PARTITION BY tariff, start_date, drop_date ORDER BY line_id DESC) = 1
)
SELECT line_id, feed, proveedor, categoria, tipo_de_cargo, consumo, start_date, drop_date,
       lag(kwh) OVER (PARTITION BY tariff, start_date ORDER BY drop_date) AS old_price, kwh AS new_price,
       greatest(least(drop_date, end_date + 1) - start_date, 0)::INT AS days_in_force
FROM stated QUALIFY old_price <> new_price
