WITH
-- include plans/reconciliation/sql/_exports.sql
,
-- include plans/reconciliation/sql/_export_findings.sql
SELECT tipo_inconsistencia, id_registro, count(*) AS total FROM export_findings WHERE column_wise GROUP BY ALL
