WITH
-- include plans/reconciliation/sql/_sides.sql
SELECT side, column_name, count(v.side) AS row_count, count(v.side) - count(text) - count(number) AS null_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (text = '') END AS empty_count,
       max(length(text))::INTEGER AS max_length, min(number) AS min_value, max(number) AS max_value
FROM (FROM column_list, unnest(['local', 'gcp']) sides(side)) LEFT JOIN column_values v USING (side, column_name)
GROUP BY side, column_name, is_text
