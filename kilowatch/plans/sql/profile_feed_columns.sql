WITH counts AS (
    SELECT feed, column_name, value, count(*) AS n
    FROM rate_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        fecha_de_reporte, pais, proveedor, categoria, tipo_de_cargo, consumo,
        precio_kwh, precio_potencia, tarifa_cargo, inicio_tarifa, fin_tarifa))
    GROUP BY ALL
)
SELECT feed, column_name, sum(n)::BIGINT AS line_count, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts GROUP BY feed, column_name
