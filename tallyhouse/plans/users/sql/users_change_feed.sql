WITH
-- include plans/users/sql/_records.sql
, incoming AS (
    SELECT *, [nome, email, idade::VARCHAR, genero, telefone] AS new_values,
           lag(new_values) OVER (PARTITION BY id ORDER BY load_no) AS earlier_values
    FROM records
),
stored AS (SELECT id, [nome, email, idade::VARCHAR, genero, telefone] AS stored_values FROM usuarios),
compared AS (
    SELECT *, coalesce(earlier_values, stored_values) AS old_values FROM incoming LEFT JOIN stored USING (id)
),
differences AS (
    SELECT *, [i FOR i IN range(1, 6) IF old_values IS NOT NULL AND old_values[i] IS DISTINCT FROM new_values[i]]
                  AS changed
    FROM compared
)
SELECT response_id, record_pos, id,
       CASE WHEN old_values IS NULL THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END
           AS change_type,
       coalesce(array_to_string([['nome', 'email', 'idade', 'genero', 'telefone'][i] FOR i IN changed], ','), '')
           AS changed_columns,
       len([i FOR i IN changed IF new_values[i] IS NULL])::INTEGER AS erased_columns
FROM differences
