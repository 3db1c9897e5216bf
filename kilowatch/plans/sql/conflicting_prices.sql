SELECT feed, proveedor, categoria, tipo_de_cargo, consumo, drop_date, start_date,
       count(DISTINCT [kwh, power, charge]) AS variants, count(*) AS line_count, min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM lines WHERE start_date IS NOT NULL GROUP BY ALL HAVING variants > 1
