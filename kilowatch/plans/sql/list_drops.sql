SELECT path, feed, name_date, digits_date, csv_path, size_bytes FROM files WHERE is_drop
