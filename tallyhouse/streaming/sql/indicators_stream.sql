WITH
-- include plans/users/sql/_records.sql
, people AS (
    SELECT id, idade, genero FROM last_records
    UNION ALL
    SELECT id, idade, genero FROM usuarios ANTI JOIN records USING (id)
),
jobs AS (SELECT usuario_id, departamento FROM empresas UNION ALL SELECT id, departamento FROM records),
-- include plans/users/sql/_indicators.sql
SELECT * FROM indicators
