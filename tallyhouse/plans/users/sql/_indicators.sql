-- The four indicators of the relations people(id, idade, genero) and jobs(usuario_id, departamento).
unrounded(nm_indicador, value) AS (
    SELECT 'percentual_ti_menos_40', count(*) FILTER (idade < 40) / nullif(count(*), 0) * 100
    FROM people JOIN jobs ON people.id = jobs.usuario_id
    WHERE regexp_matches(translate(jobs.departamento, 'TECHINGR', 'techingr'), 'tech|it|engineering')
    UNION ALL
    SELECT 'media_idade', avg(idade) FROM people
    UNION ALL
    SELECT 'total_departamentos_unicos', count(DISTINCT departamento) FROM jobs
    UNION ALL
    SELECT 'percentual_mulheres', count(*) FILTER (lower(genero) = 'female') / nullif(count(*), 0) * 100 FROM people
),
indicators AS (
    SELECT nm_indicador, round(value::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS vlr_indicador FROM unrounded
)
