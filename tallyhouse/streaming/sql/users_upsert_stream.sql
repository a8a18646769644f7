WITH
-- include plans/users/sql/_records.sql
SELECT id, nome, email, idade, genero, telefone, response_id, fetched_at FROM last_records
