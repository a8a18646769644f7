WITH
-- include plans/reconciliation/sql/_exports.sql
SELECT * FROM export_rows
