SELECT p.line_id AS earlier_line_id, q.line_id AS later_line_id, p.feed, q.start_date AS overlap_start,
       least(p.end_date, q.end_date) AS overlap_end,
       [p.kwh, p.power, p.charge] IS NOT DISTINCT FROM [q.kwh, q.power, q.charge] AS same_prices
FROM periods p JOIN periods q ON p.tariff = q.tariff AND q.start_date > p.start_date AND q.start_date <= p.end_date
