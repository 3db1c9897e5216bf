SELECT ctry_cd, categoria, tipo_de_cargo, consumo,
       (row_number() OVER (market ORDER BY min(kwh), short_name))::INT AS position,
       short_name AS sply_nm, min(kwh) AS price, count(*) OVER market AS supplier_count
FROM current_lines
WHERE DATE '2024-03-31' BETWEEN start_date AND end_date AND kwh > 0 AND ctry_cd IS NOT NULL AND short_name IS NOT NULL
GROUP BY ctry_cd, categoria, tipo_de_cargo, consumo, short_name
WINDOW market AS (PARTITION BY ctry_cd, categoria, tipo_de_cargo, consumo)
QUALIFY position <= 3
