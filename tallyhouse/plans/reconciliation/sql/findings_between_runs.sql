WITH
-- include plans/reconciliation/sql/_exports.sql
,
-- include plans/reconciliation/sql/_export_findings.sql
,
-- include plans/reconciliation/sql/_pairs.sql
SELECT tipo_inconsistencia, id_registro,
       count(*) FILTER (NOT is_later) AS earlier_total, count(*) FILTER (is_later) AS later_total,
       CASE WHEN earlier_total = 0 THEN 'new' WHEN later_total = 0 THEN 'resolved' ELSE 'persisting' END AS status
FROM (SELECT *, false AS is_later FROM findings UNION ALL SELECT *, true FROM export_findings)
GROUP BY tipo_inconsistencia, id_registro
