WITH
-- include plans/reconciliation/sql/_sides.sql
SELECT id,
       CASE WHEN sum(gcp_copies) = 0 THEN 'insert' WHEN sum(local_copies) = 0 THEN 'delete' ELSE 'replace' END
           AS repair_action,
       sum(gcp_copies)::BIGINT AS rows_removed, sum(local_copies)::BIGINT AS rows_written
FROM balances WHERE id IS NOT NULL GROUP BY id HAVING bool_or(local_copies <> gcp_copies)
