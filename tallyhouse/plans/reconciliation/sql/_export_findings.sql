-- The findings between the two exports, by the definitions for the stored copies.
export_findings AS (
    WITH application_record_local AS (SELECT * EXCLUDE (side) FROM export_rows WHERE side = 'local'),
         application_record_gcp AS (SELECT * EXCLUDE (side) FROM export_rows WHERE side = 'gcp'),
-- include plans/reconciliation/sql/_pairs.sql
    FROM findings
)
