WITH
-- include plans/reconciliation/sql/_pairs.sql
,
-- include plans/reconciliation/sql/_cells.sql
SELECT * FROM cells WHERE local_text IS DISTINCT FROM gcp_text OR local_number IS DISTINCT FROM gcp_number
