WITH decisions AS (
    SELECT spelling, short_name AS decision FROM spelling_reviews
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY reviewed_on DESC, review_id DESC) = 1
),
recoded AS (
    SELECT line_id, feed, drop_date, sply_nm_full, sply_nm AS old_code,
           CASE WHEN spelling IS NULL THEN sply_nm ELSE coalesce(decision, 'Unknown') END AS new_code
    FROM standardized LEFT JOIN decisions ON sply_nm_full = spelling
)
SELECT line_id, feed, drop_date, sply_nm_full, new_code AS sply_nm, nullif(old_code, new_code) AS previous_sply_nm FROM recoded
