WITH RECURSIVE
-- include plans/users/sql/_records.sql
, visits AS (
    SELECT fetched_at, NULL::VARCHAR AS field_path, element AS value FROM elements
    UNION ALL
    SELECT fetched_at, concat_ws('.', field_path, member.key), member.value
    FROM (FROM visits WHERE json_type(value) = 'OBJECT') parent, json_each(parent.value) member
)
SELECT field_path,
       CASE coalesce(json_type(value), 'NULL')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM visits WHERE field_path IS NOT NULL GROUP BY ALL
