WITH marked AS (
    SELECT *, [nome_empresa, cargo, departamento] AS job,
           job IS DISTINCT FROM lag(job) OVER (PARTITION BY usuario_id ORDER BY id) AS kept
    FROM empresas
),
runs AS (
    SELECT kept_id AS id, usuario_id, nome_empresa, cargo, departamento, count(*) AS copies
    FROM (SELECT *, max(id) FILTER (kept) OVER (PARTITION BY usuario_id ORDER BY id) AS kept_id FROM marked)
    GROUP BY ALL
)
SELECT *, id = max(id) OVER (PARTITION BY usuario_id) AS is_current FROM runs
