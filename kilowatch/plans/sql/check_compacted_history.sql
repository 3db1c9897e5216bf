SELECT as_of, CASE WHEN expired_count > 0 THEN 200 ELSE 204 END AS status_code,
       CASE WHEN expired_count > 0 THEN 'OUT OF DATE' ELSE 'UP TO DATE' END AS msg,
       line_count, expired_count, undated_count, least(expired_count, 1000) AS result_count
FROM (
    SELECT as_of, count(line_id) AS line_count, count(*) FILTER (end_date <= as_of) AS expired_count,
           count(line_id) - count(end_date) AS undated_count
    FROM (VALUES (DATE '2019-12-31'), (DATE '2022-06-30')) AS days (as_of) LEFT JOIN lines ON true
    GROUP BY as_of
)
