WITH
-- include plans/users/sql/_staff.sql
SELECT departamento,
       bool_or(list_has_any(regexp_split_to_array(folded, '[^A-Za-z0-9]'), ['tech', 'it', 'engineering']))
           AS whole_word,
       count(*) AS company_rows,
       count(DISTINCT usuario_id) AS users,
       count(*) FILTER (idade < 40) AS under_40_rows,
       count(*) / sum(count(*)) OVER () AS weight
FROM staff WHERE in_it GROUP BY departamento
