SELECT feed,
       CASE WHEN drop_count = 0 THEN 'no_drop' WHEN undated > 0 THEN 'undated_drop'
            WHEN size_bytes = 0 THEN 'empty_drop' ELSE 'ok' END AS outcome,
       CASE WHEN undated = 0 THEN path END AS path,
       CASE WHEN undated = 0 THEN name_date END AS drop_date,
       drop_count
FROM (
    SELECT feeds.feed, count(path) AS drop_count, count(path) - count(name_date) AS undated
    FROM feeds LEFT JOIN files ON feeds.feed = files.feed AND is_drop GROUP BY feeds.feed
) LEFT JOIN newest_files USING (feed)
