WITH stated AS (
    SELECT * FROM banded WHERE start_date <= end_date
    QUALIFY row_number() OVER (PARTITION BY tariff, start_date ORDER BY line_id DESC) = 1
),
rates AS (
    SELECT * EXCLUDE (kwh), kwh AS price FROM stated WHERE DATE '2024-03-31' BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY tariff ORDER BY start_date DESC) = 1
),
blocks AS (
    SELECT *, CASE WHEN tipo_de_cargo = 'Energía' AND price IS NOT NULL
                   THEN CASE WHEN kwh > above THEN least(kwh, up_to) - above ELSE 0 END END AS block
    FROM (SELECT *, unnest([100, 400, 2000]) AS kwh FROM rates)
)
SELECT feed, proveedor, categoria, kwh, sum(block)::BIGINT AS priced_kwh,
       sum(block * price::DECIMAL(30, 6))::DECIMAL(30, 6) AS energy_cost,
       coalesce(sum(charge) FILTER (above < kwh AND (up_to IS NULL OR kwh <= up_to)), 0)::DECIMAL(30, 6) AS fixed_charge,
       CASE WHEN priced_kwh = kwh AND count(charge) FILTER (above IS NULL) = 0
            THEN (energy_cost + fixed_charge)::DECIMAL(30, 6) END AS total
FROM blocks GROUP BY feed, proveedor, categoria, kwh HAVING priced_kwh IS NOT NULL
