WITH
-- include plans/reconciliation/sql/_pairs.sql
,
-- include plans/reconciliation/sql/_cells.sql
,
-- include plans/reconciliation/sql/_sides.sql
, judged AS (
    SELECT *, local_text IS NULL AND local_number IS NULL AS local_null,
           gcp_text IS NULL AND gcp_number IS NULL AS gcp_null,
           local_text IS DISTINCT FROM gcp_text OR local_number IS DISTINCT FROM gcp_number AS mismatch
    FROM cells
)
SELECT column_name, count(id) AS pairs,
       count(*) FILTER (mismatch AND NOT local_null AND NOT gcp_null) AS different_values,
       count(*) FILTER (mismatch AND local_null) AS null_in_local,
       count(*) FILTER (mismatch AND gcp_null) AS null_in_gcp,
       count(*) FILTER (mismatch) / nullif(count(id), 0) AS mismatch_rate,
       count(DISTINCT id) FILTER (mismatch) AS ids_affected
FROM column_list LEFT JOIN judged USING (column_name) WHERE column_name <> 'id' GROUP BY column_name
