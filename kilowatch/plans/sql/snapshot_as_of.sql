SELECT * EXCLUDE (arrived_at) FROM standardized WHERE arrived_at < TIMESTAMP '2023-10-01'
QUALIFY drop_date = max(drop_date) OVER (PARTITION BY feed)
