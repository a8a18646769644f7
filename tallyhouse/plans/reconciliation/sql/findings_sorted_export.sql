WITH
-- include plans/reconciliation/sql/_pairs.sql
SELECT row_number() OVER (ORDER BY tipo_inconsistencia, id_registro) AS list_pos, tipo_inconsistencia, id_registro
FROM findings
