WITH people AS (
    SELECT idade, genero, departamento,
           CASE WHEN idade < 40 THEN 'under_40' WHEN idade >= 40 THEN '40_plus' ELSE 'unknown' END AS age_band
    FROM usuarios u
    LEFT JOIN (FROM empresas QUALIFY id = max(id) OVER (PARTITION BY usuario_id)) e ON e.usuario_id = u.id
),
at_each_grain AS (
    SELECT 'department_band' AS grain, departamento, age_band, idade, genero FROM people
    UNION ALL SELECT 'department', departamento, NULL, idade, genero FROM people
    UNION ALL SELECT 'band', NULL, age_band, idade, genero FROM people
    UNION ALL SELECT 'all', NULL, NULL, idade, genero FROM people
)
SELECT grain, departamento, age_band, count(*) AS users, avg(idade) AS media_idade,
       count(*) FILTER (lower(genero) = 'female') / count(*) * 100 AS percentual_mulheres
FROM at_each_grain GROUP BY ALL
