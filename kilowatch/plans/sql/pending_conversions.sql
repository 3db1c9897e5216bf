WITH newest AS (
    SELECT feeds.feed, path, digits_date, csv_path, uploaded_at
    FROM feeds LEFT JOIN files ON starts_with(path, 'rates_' || feeds.feed || '/') AND ends_with(path, '.xlsx')
    WHERE feeds.workbook
    QUALIFY row_number() OVER (PARTITION BY feeds.feed ORDER BY digits_date DESC NULLS FIRST, path) = 1
)
SELECT feed,
       CASE WHEN path IS NULL THEN 'no_workbook' WHEN digits_date IS NULL THEN 'undated'
            WHEN EXISTS (FROM uploads u WHERE u.path = newest.csv_path AND u.uploaded_at >= newest.uploaded_at)
            THEN 'converted' ELSE 'pending' END AS status,
       CASE WHEN digits_date IS NOT NULL THEN path END AS path,
       digits_date AS workbook_date,
       CASE WHEN digits_date IS NOT NULL THEN csv_path END AS csv_path
FROM newest
