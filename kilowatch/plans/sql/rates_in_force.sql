SELECT line_id, on_date, feed, proveedor, categoria, tipo_de_cargo, consumo, start_date, end_date,
       kwh AS precio_kwh, power AS precio_potencia, charge AS tarifa_cargo
FROM periods JOIN (SELECT last_day(month) AS on_date FROM months WHERE month(month) % 3 = 0)
ON on_date BETWEEN start_date AND end_date
QUALIFY start_date = max(start_date) OVER (PARTITION BY tariff, on_date)
