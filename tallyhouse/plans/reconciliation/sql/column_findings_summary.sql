WITH
-- include plans/reconciliation/sql/_pairs.sql
SELECT tipo_inconsistencia, count(*) AS total,
       (row_number() OVER (ORDER BY count(*) DESC, tipo_inconsistencia))::INTEGER AS list_pos
FROM findings WHERE column_wise GROUP BY tipo_inconsistencia
