WITH
-- include plans/users/sql/_records.sql
SELECT * FROM faults
