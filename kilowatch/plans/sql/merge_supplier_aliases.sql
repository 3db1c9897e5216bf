WITH decisions AS (
    SELECT spelling AS full_name, review_id, short_name AS decision FROM spelling_reviews
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY reviewed_on DESC, review_id DESC) = 1
),
changes AS (
    SELECT full_name, short_name AS old_short_name,
           CASE WHEN review_id IS NULL THEN short_name ELSE decision END AS new_short_name,
           CASE WHEN old_short_name IS NOT DISTINCT FROM new_short_name THEN 'unchanged'
                WHEN old_short_name IS NULL THEN 'inserted' WHEN new_short_name IS NULL THEN 'deleted'
                ELSE 'updated' END AS action
    FROM supplier_aliases FULL JOIN decisions USING (full_name)
)
SELECT changes.*, count(line_id) FILTER (action <> 'unchanged') AS affected_lines
FROM changes LEFT JOIN rate_lines ON proveedor = full_name GROUP BY ALL
