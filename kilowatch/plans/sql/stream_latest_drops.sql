SELECT feed, path, name_date AS drop_date, size_bytes, uploaded_at FROM newest_files
