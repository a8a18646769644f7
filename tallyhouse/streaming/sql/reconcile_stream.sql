WITH
-- include plans/reconciliation/sql/_pairs.sql
SELECT tipo_inconsistencia, id_registro, count(*) AS total FROM findings GROUP BY ALL
