SELECT first(line_id ORDER BY arrived_at, line_id) AS line_id, feed, drop_date, count(*) AS copies
FROM rate_lines
GROUP BY feed, drop_date, fecha_de_reporte, pais, proveedor, categoria, tipo_de_cargo, consumo,
         precio_kwh, precio_potencia, tarifa_cargo, inicio_tarifa, fin_tarifa, observaciones
