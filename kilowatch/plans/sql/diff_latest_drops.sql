WITH aged AS (
    SELECT statements.*, max(drop_no) OVER (PARTITION BY feed) - drop_no AS age, drop_no
    FROM statements JOIN loaded_drops USING (feed, drop_date)
),
older AS (SELECT * FROM aged WHERE age = 1),
newer AS (SELECT * FROM aged WHERE age = 0 AND drop_no > 1)
SELECT tariff[1] AS feed, tariff[2] AS proveedor, tariff[3] AS categoria, tariff[4] AS tipo_de_cargo, tariff[5] AS consumo,
       CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed'
            WHEN o.start_date IS DISTINCT FROM n.start_date THEN 'renewed'
            WHEN (o.end_date, o.kwh, o.power, o.charge) IS DISTINCT FROM (n.end_date, n.kwh, n.power, n.charge)
            THEN 'amended' END AS change,
       o.line_id AS old_line_id, n.line_id AS new_line_id, o.kwh AS old_kwh, n.kwh AS new_kwh
FROM older o FULL JOIN newer n USING (tariff) WHERE change IS NOT NULL
