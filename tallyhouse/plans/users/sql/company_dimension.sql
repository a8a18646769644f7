WITH
-- include plans/users/sql/_clean_names.sql
SELECT row_number() OVER (ORDER BY min(id)) AS company_key, clean_name,
       first(nome_empresa ORDER BY uses DESC, id) AS display_name,
       count(*) AS company_rows, count(DISTINCT usuario_id) AS users
FROM (SELECT *, count(*) OVER (PARTITION BY nome_empresa) AS uses FROM named)
GROUP BY clean_name
