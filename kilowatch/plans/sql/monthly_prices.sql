SELECT ctry_cd, tipo_de_cargo, month, sum(days)::BIGINT AS tariff_days, sum(kwh * days)::DOUBLE / sum(days) AS mean_price
FROM (
    SELECT *, least(end_date, last_day(month)) - greatest(start_date, month) + 1 AS days
    FROM periods JOIN months ON start_date <= last_day(month) AND end_date >= month
    WHERE kwh > 0 AND ctry_cd IS NOT NULL
)
GROUP BY ALL
