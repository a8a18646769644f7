WITH
-- include plans/reconciliation/sql/_exports.sql
, typed AS (
    SELECT side, file_id, column_pos::INTEGER AS column_pos, column_name,
           count(texts) - count(texts[column_pos]) AS null_values, count(texts[column_pos]) AS filled_values,
           CASE WHEN bool_and(regexp_full_match(texts[column_pos], '-?[0-9]{1,18}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(texts[column_pos], '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT side, file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_pos
          FROM headers)
    LEFT JOIN full_lines USING (side, file_id) GROUP BY side, file_id, column_pos, column_name
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY column_name) > 1 AS type_conflict FROM typed
