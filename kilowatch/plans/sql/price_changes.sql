SELECT line_id, feed, proveedor, categoria, tipo_de_cargo, consumo, start_date,
       lag(kwh) OVER (PARTITION BY tariff ORDER BY start_date) AS old_price, kwh AS new_price,
       new_price::DOUBLE / old_price::DOUBLE AS price_ratio
FROM periods WHERE kwh > 0 QUALIFY new_price <> old_price
