SELECT * EXCLUDE (drop_date, arrived_at) FROM standardized
WHERE inv_pbl_rt_end <= DATE '2024-03-31' AND line_id IN (SELECT line_id FROM current_lines)
