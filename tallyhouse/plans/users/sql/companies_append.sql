WITH
-- include plans/users/sql/_records.sql
SELECT * FROM empresas
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM empresas) + load_no, id, nome_empresa, cargo, departamento FROM records
