WITH
-- include plans/users/sql/_records.sql
, people AS (FROM last_records), jobs AS (SELECT id AS usuario_id, departamento FROM records),
-- include plans/users/sql/_indicators.sql
SELECT * FROM indicators
