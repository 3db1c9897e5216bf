SELECT line_id, feed, nullif(COLUMNS(* EXCLUDE (line_id, feed, drop_date, arrived_at)), '') AS "\0"
FROM rate_lines QUALIFY drop_date = max(drop_date) OVER (PARTITION BY feed)
