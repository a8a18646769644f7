WITH
-- include plans/users/sql/_records.sql
, people AS (
    SELECT id, nome, email, idade, genero, telefone FROM last_records
    UNION ALL
    SELECT * FROM usuarios ANTI JOIN records USING (id)
),
jobs AS (SELECT usuario_id FROM empresas UNION ALL SELECT id FROM records)
SELECT *, (SELECT count(*) FROM jobs WHERE usuario_id = people.id) AS company_rows FROM people
