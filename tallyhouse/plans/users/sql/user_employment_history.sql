WITH
-- include plans/users/sql/_records.sql
, marked AS (
    SELECT *, [nome_empresa, cargo, departamento] AS job,
           job IS DISTINCT FROM lag(job) OVER (PARTITION BY id ORDER BY load_no) AS starts
    FROM records
),
periods AS (
    SELECT id AS usuario_id, period_no, nome_empresa, cargo, departamento,
           min(fetched_at) AS valid_from, count(*) AS size
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY load_no) AS period_no FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (size), lead(valid_from) OVER (PARTITION BY usuario_id ORDER BY period_no) AS valid_to, size AS records
FROM periods
