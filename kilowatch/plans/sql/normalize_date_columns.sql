WITH cells AS (
    SELECT line_id, name, split_part(trim(text, ' '), ' ', 1) AS word,
           text IS NULL OR word = '' OR text IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS blank,
           CASE WHEN contains(word, '0000') THEN NULL
                WHEN regexp_full_match(word, '\d{4}-\d\d-\d\d') THEN try_strptime(word, '%Y-%m-%d')
                WHEN regexp_full_match(word, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(word, '%m/%d/%Y') END AS day,
           strftime(day, '%m/%d/') || lpad(year(day)::VARCHAR, 4, '0') AS normalized
    FROM rate_lines UNPIVOT INCLUDE NULLS (text FOR name IN (fecha_de_reporte, inicio_tarifa, fin_tarifa))
)
SELECT line_id, max(normalized) FILTER (name = 'fecha_de_reporte') AS fecha_de_reporte,
       max(normalized) FILTER (name = 'inicio_tarifa') AS inicio_tarifa,
       max(normalized) FILTER (name = 'fin_tarifa') AS fin_tarifa,
       coalesce(list(name ORDER BY name) FILTER (day IS NULL AND NOT blank), []) AS bad_columns
FROM cells GROUP BY line_id
