SELECT feed, drop_date, line_count,
       CASE WHEN drop_no > 3 THEN median(line_count::DOUBLE) OVER (
           PARTITION BY feed ORDER BY drop_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS usual_lines,
       CASE WHEN usual_lines IS NULL THEN 'unknown' WHEN line_count < usual_lines / 2 THEN 'short'
            WHEN line_count > usual_lines * 1.5 THEN 'long' ELSE 'normal' END AS verdict
FROM loaded_drops
