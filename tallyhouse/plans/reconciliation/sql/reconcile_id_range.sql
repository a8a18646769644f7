WITH
-- include plans/reconciliation/sql/_pairs.sql
SELECT 'whole_row' AS variant, tipo_inconsistencia, id_registro, count(*) AS total
FROM findings WHERE id_registro BETWEEN 5008804 AND 5008900 GROUP BY ALL
UNION ALL
SELECT 'columns', tipo_inconsistencia, id_registro, count(*)
FROM findings WHERE id_registro BETWEEN 5008804 AND 5100000 AND column_wise GROUP BY ALL
