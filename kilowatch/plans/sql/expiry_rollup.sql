SELECT ['supplier', 'country', NULL, 'total'][grouping(ctry_cd, sply_nm) + 1] AS level, ctry_cd, sply_nm,
       count(*) AS line_count, count(*) FILTER (end_date <= DATE '2024-03-31') AS expired_count,
       count(*) - count(end_date) AS undated_count, min(end_date) FILTER (end_date <= DATE '2024-03-31') AS oldest_end
FROM (SELECT *, coalesce(short_name, 'Unknown') AS sply_nm FROM current_lines)
GROUP BY ROLLUP (ctry_cd, sply_nm)
