WITH ladders AS (
    SELECT feed, proveedor, categoria, tipo_de_cargo, list(above) AS starts, list(up_to) AS ends
    FROM (SELECT DISTINCT feed, proveedor, categoria, tipo_de_cargo, consumo, above, up_to FROM banded)
    GROUP BY ALL HAVING count(above) = count(*)
)
SELECT feed, proveedor, categoria, tipo_de_cargo, limit_kwh,
       len([kwh FOR kwh IN ends IF kwh = limit_kwh]) AS bands_ending,
       len([kwh FOR kwh IN starts IF kwh = limit_kwh]) AS bands_starting
FROM (SELECT *, unnest(list_distinct(starts || ends || [0])) AS limit_kwh FROM ladders)
WHERE bands_starting <> 1 OR (bands_ending <> 1 AND limit_kwh > 0)
