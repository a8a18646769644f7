WITH
-- include plans/users/sql/_staff.sql
SELECT nome_empresa,
       count(*) FILTER (once) AS users,
       count(*) FILTER (in_it AND idade < 40) / nullif(count(*) FILTER (in_it), 0) * 100 AS percentual_ti_menos_40,
       avg(idade) FILTER (once) AS media_idade,
       count(DISTINCT departamento) AS total_departamentos_unicos,
       count(*) FILTER (once AND lower(genero) = 'female') / users * 100 AS percentual_mulheres
FROM (SELECT *, row_number() OVER (PARTITION BY nome_empresa, usuario_id) = 1 AS once FROM staff)
GROUP BY nome_empresa
