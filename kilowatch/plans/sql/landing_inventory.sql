SELECT coalesce(array_to_string(steps[1:depth], '/'), '') AS folder, depth::INTEGER AS depth, count(*) AS file_count,
       sum(size)::BIGINT AS size_bytes, count(*) FILTER (size = 0) AS empty_count, count(*) FILTER (is_drop) AS drop_count,
       max(try_cast(digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] AS DATE))
           FILTER (is_drop AND regexp_full_match(digits, '\d{8}') AND digits NOT LIKE '0000%') AS newest_drop_date
FROM (
    SELECT string_split(path, '/') AS steps, unnest(range(len(steps))) AS depth, octet_length(content) AS size,
           contains(path, 'rate_' || feed || '_') AS is_drop, split_part(split_part(path, '_', -1), '.', 1) AS digits
    FROM drop_files LEFT JOIN feeds ON starts_with(path, 'rates_') AND feed = regexp_extract(path, '^rates_([^_/]*)', 1)
)
GROUP BY 1, 2
