SELECT feed, proveedor, categoria, tipo_de_cargo, consumo, max(end_date) AS last_end,
       (DATE '2024-03-31' - max(end_date))::INT AS days_overdue,
       count(end_date) AS expired_lines, count(*) - count(end_date) AS undated_lines
FROM current_lines GROUP BY feed, proveedor, categoria, tipo_de_cargo, consumo HAVING last_end <= DATE '2024-03-31'
