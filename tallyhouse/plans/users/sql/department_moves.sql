SELECT from_department, departamento AS to_department, count(*) AS moves, count(DISTINCT usuario_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share
FROM (
    SELECT *, lag(departamento) OVER (PARTITION BY usuario_id ORDER BY id) AS from_department
    FROM empresas WHERE departamento IS NOT NULL
)
WHERE from_department <> departamento GROUP BY from_department, departamento
