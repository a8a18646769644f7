WITH keyed(table_name, key_value, whole_row) AS (
    SELECT 'application_record_local', id, dense_rank() OVER (ORDER BY t) FROM application_record_local t
    UNION ALL SELECT 'application_record_gcp', id, dense_rank() OVER (ORDER BY t) FROM application_record_gcp t
    UNION ALL SELECT 'payments', payment_id, dense_rank() OVER (ORDER BY t) FROM payments t
)
SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'not_null' ELSE 'unique' END AS broken_rule,
       count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
