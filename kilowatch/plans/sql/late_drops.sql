SELECT late.feed, late.drop_date, max(newer.drop_date) AS superseded_by,
       (late.arrived_at::DATE - late.drop_date)::INT AS delay_days, late.line_count
FROM loaded_drops late
JOIN loaded_drops newer ON newer.feed = late.feed AND newer.drop_date > late.drop_date AND newer.arrived_at < late.arrived_at
GROUP BY ALL
