SELECT p.feed, p.proveedor, p.categoria, p.tipo_de_cargo, p.consumo, p.end_date + 1 AS gap_start,
       min(q.start_date) - 1 AS gap_end, (min(q.start_date) - p.end_date - 1)::INT AS gap_days
FROM periods p JOIN periods q ON p.tariff = q.tariff AND q.end_date > p.end_date
GROUP BY p.feed, p.proveedor, p.categoria, p.tipo_de_cargo, p.consumo, p.end_date HAVING gap_days > 0
