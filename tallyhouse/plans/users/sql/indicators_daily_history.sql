WITH
-- include plans/users/sql/_records.sql
, so_far AS (
    SELECT *, regexp_matches(translate(departamento, 'TECHINGR', 'techingr'), 'tech|it|engineering') AS in_it,
           row_number() OVER newest_first = 1 AS is_user, first_value(idade) OVER newest_first AS age_that_day
    FROM (SELECT DISTINCT fetched_at::DATE AS as_of_date FROM records) JOIN records ON fetched_at::DATE <= as_of_date
    WINDOW newest_first AS (PARTITION BY as_of_date, id ORDER BY load_no DESC)
)
SELECT as_of_date,
       count(*) FILTER (is_user) AS users,
       count(*) FILTER (in_it AND age_that_day < 40) / nullif(count(*) FILTER (in_it), 0) * 100
           AS percentual_ti_menos_40,
       avg(idade) FILTER (is_user) AS media_idade,
       count(DISTINCT departamento) AS total_departamentos_unicos,
       count(*) FILTER (is_user AND lower(genero) = 'female') / users * 100 AS percentual_mulheres
FROM so_far GROUP BY as_of_date
