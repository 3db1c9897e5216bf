SELECT * EXCLUDE (arrived_at) FROM standardized
