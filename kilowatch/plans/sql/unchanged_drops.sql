WITH contents AS (
    SELECT feed, drop_date, list_sort(list(DISTINCT [pais, proveedor, categoria, tipo_de_cargo, consumo, precio_kwh,
                                                    precio_potencia, tarifa_cargo, inicio_tarifa, fin_tarifa])) AS content
    FROM rate_lines GROUP BY ALL
),
marked AS (
    SELECT feed, drop_date, len(content) AS distinct_lines,
           content IS NOT DISTINCT FROM lag(content) OVER (PARTITION BY feed ORDER BY drop_date) AS unchanged
    FROM contents
)
SELECT *, max(drop_date) FILTER (NOT unchanged) OVER (PARTITION BY feed ORDER BY drop_date) AS same_since FROM marked
