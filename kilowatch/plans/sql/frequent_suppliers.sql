SELECT proveedor, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines,
       coalesce(short_name, 'Unknown') AS sply_nm
FROM lines WHERE proveedor IS NOT NULL GROUP BY proveedor, short_name QUALIFY estimated_lines * 1000 >= total_lines
