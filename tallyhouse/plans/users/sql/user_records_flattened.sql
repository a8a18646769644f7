WITH
-- include plans/users/sql/_records.sql
SELECT fetched_at, * EXCLUDE (fetched_at, load_no) FROM records
