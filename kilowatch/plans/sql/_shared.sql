WITH
-- Every line with its dates and prices parsed, its country coded and its supplier looked up.
lines AS (
    SELECT * EXCLUDE (dates, prices),
           dates[1] AS report_date, dates[2] AS start_date, dates[3] AS end_date,
           prices[1] AS kwh, prices[2] AS power, prices[3] AS charge,
           [feed, proveedor, categoria, tipo_de_cargo, consumo] AS tariff,
           CASE pais WHEN 'Bolivia' THEN 'BO' WHEN 'Colombia' THEN 'CO' WHEN 'El Salvador' THEN 'SV'
                     WHEN 'Guatemala' THEN 'GT' WHEN 'Honduras' THEN 'HN' WHEN 'Salvador' THEN 'SV' END AS ctry_cd
    FROM (
        SELECT rate_lines.*, short_name,
               [CASE WHEN day NOT LIKE '%/0000' THEN try_strptime(day, '%m/%d/%Y')::DATE END
                FOR day IN [regexp_extract(text, '^[ \t]*(\d{1,2}/\d{1,2}/\d{4})(\D|$)', 1)
                            FOR text IN [fecha_de_reporte, inicio_tarifa, fin_tarifa]]] AS dates,
               [CASE WHEN regexp_full_match(text, ' *\d{1,9}([.,]\d{1,6})? *')
                     THEN replace(text, ',', '.')::DECIMAL(15, 6) END
                FOR text IN [precio_kwh, precio_potencia, tarifa_cargo]] AS prices
        FROM rate_lines LEFT JOIN supplier_aliases ON proveedor = full_name
    )
),
current_lines AS (
    SELECT * FROM lines QUALIFY drop_date = max(drop_date) OVER (PARTITION BY feed)
),
-- The current lines with the kWh above which their band starts and up to which it runs.
banded AS (
    SELECT *, CASE WHEN consumo IS NULL OR trim(consumo, ' ') = 'Todo' THEN 0
                   WHEN regexp_full_match(consumo, ' *>\d{1,9} *') THEN low
                   WHEN low <= up_to THEN greatest(low - 1, 0) END AS above
    FROM (
        SELECT *, try_cast(regexp_extract(consumo, '\d+') AS BIGINT) AS low,
               try_cast(regexp_extract(consumo, '^ *\d{1,9}-(\d{1,9}) *$', 1) AS BIGINT) AS up_to
        FROM current_lines
    )
),
standardized AS (
    SELECT line_id, feed, drop_date, arrived_at, report_date AS rprt_dt, ctry_cd, proveedor AS sply_nm_full,
           categoria AS rt, tipo_de_cargo AS tp_chrg, consumo AS cnsmpt, precio_kwh AS prc_per_kwh_wh_iva_pbl_rt,
           precio_potencia AS prc_per_kw_wh_iva_pot, tarifa_cargo AS prc_per_trf_chrg,
           start_date AS inv_pbl_rt_start, end_date AS inv_pbl_rt_end, coalesce(short_name, 'Unknown') AS sply_nm
    FROM lines
),
-- The drops of the archive, numbered within their feed.
loaded_drops AS (
    SELECT feed, drop_date, count(*) AS line_count, min(arrived_at) AS arrived_at,
           row_number() OVER (PARTITION BY feed ORDER BY drop_date) AS drop_no
    FROM rate_lines GROUP BY feed, drop_date
),
-- The line that states a tariff in a drop.
statements AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY tariff, drop_date ORDER BY start_date DESC NULLS LAST, line_id DESC) = 1
),
-- The line that states a tariff's period.
periods AS (
    SELECT * FROM lines WHERE start_date <= end_date
    QUALIFY row_number() OVER (PARTITION BY tariff, start_date ORDER BY drop_date DESC, line_id DESC) = 1
),
months AS (
    SELECT range::DATE AS month FROM range(DATE '2022-04-01', DATE '2024-04-01', INTERVAL 1 MONTH)
),
-- Every distinct upload with what its path says.
uploads AS (
    SELECT named.* EXCLUDE (dates), workbook, dates[1] AS name_date, dates[2] AS digits_date,
           coalesce(workbook IS NOT NULL AND contains(path, 'rate_' || named.feed || '_'), false) AS is_drop,
           CASE WHEN ends_with(path, '.xlsx') THEN left(path, -5) || '.csv' END AS csv_path
    FROM (
        SELECT DISTINCT *,
               CASE WHEN starts_with(path, 'rates_') THEN regexp_extract(path, '^rates_([^_/]*)', 1) END AS feed,
               [CASE WHEN regexp_full_match(text, '\d{8}') AND text NOT LIKE '0000%'
                     THEN try_cast(text[1:4] || '-' || text[5:6] || '-' || text[7:8] AS DATE) END
                FOR text IN [split_part(split_part(path, '_', -1), '.', 1), regexp_extract(path, '\d{8}')]] AS dates
        FROM drop_uploads
    ) AS named LEFT JOIN feeds ON named.feed = feeds.feed
),
-- The latest upload of each path.
files AS (
    SELECT * FROM uploads QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
newest_files AS (
    SELECT * FROM files WHERE is_drop AND name_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY name_date DESC, ends_with(path, '.xlsx') <> workbook, path) = 1
)
