SELECT line_id, kwh AS precio_kwh, power AS precio_potencia, charge AS tarifa_cargo,
       (list_count([l.precio_kwh, l.precio_potencia, l.tarifa_cargo]) - list_count([kwh, power, charge]))::INT
           AS unreadable_prices,
       CASE WHEN regexp_full_match(consumo, ' *(\d{1,9}-\d{1,9}|>\d{1,9}) *')
            THEN regexp_extract(consumo, '\d+')::BIGINT END AS band_from,
       CASE WHEN regexp_full_match(consumo, ' *\d{1,9}-\d{1,9} *') THEN split_part(consumo, '-', 2)::BIGINT END AS band_to
FROM lines l
