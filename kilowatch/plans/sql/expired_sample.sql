SELECT (row_number() OVER (ORDER BY end_date, line_id))::INT AS position,
       line_id, feed, proveedor, categoria, tipo_de_cargo, consumo, end_date, count(*) OVER () AS expired_count
FROM current_lines WHERE end_date <= DATE '2024-03-31' QUALIFY position <= 1000
