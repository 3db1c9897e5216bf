SELECT path, feed,
       CASE WHEN feed IS NULL THEN 'no_folder' WHEN workbook IS NULL THEN 'unknown_feed'
            WHEN NOT is_drop THEN 'not_a_drop' WHEN name_date IS NULL THEN 'undated'
            WHEN NOT (ends_with(path, '.csv') OR ends_with(path, '.xlsx')) THEN 'odd_extension'
            WHEN NOT starts_with(path, 'rates_' || feed || '/') THEN 'sibling_folder'
            WHEN digits_date IS DISTINCT FROM name_date THEN 'date_conflict' END AS problem,
       count(*) AS upload_count
FROM uploads WHERE problem IS NOT NULL GROUP BY ALL
