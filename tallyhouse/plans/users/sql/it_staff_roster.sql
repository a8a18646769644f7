WITH
-- include plans/users/sql/_staff.sql
SELECT id AS empresa_id, usuario_id, nome, idade, nome_empresa, cargo, departamento,
       CASE WHEN folded LIKE '%tech%' THEN 'tech' WHEN folded LIKE '%it%' THEN 'it' ELSE 'engineering' END AS keyword,
       coalesce(idade < 40, false) AS under_40
FROM staff WHERE in_it
