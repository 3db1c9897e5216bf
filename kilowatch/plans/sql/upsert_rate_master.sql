SELECT feed, proveedor, categoria, tipo_de_cargo, consumo, line_id, start_date, end_date,
       kwh AS precio_kwh, power AS precio_potencia, charge AS tarifa_cargo,
       min(drop_date) OVER (PARTITION BY tariff) AS first_drop, drop_date AS last_drop,
       drop_date = max(drop_date) OVER (PARTITION BY feed) AS listed
FROM statements QUALIFY drop_date = max(drop_date) OVER (PARTITION BY tariff)
