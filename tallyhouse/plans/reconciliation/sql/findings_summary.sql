WITH
-- include plans/reconciliation/sql/_pairs.sql
SELECT tipo_inconsistencia, count(*) AS total_inconsistencias,
       (row_number() OVER (ORDER BY count(*) DESC, tipo_inconsistencia))::INTEGER AS list_pos
FROM findings GROUP BY tipo_inconsistencia
