-- Company rows that have a name, with its clean form.
named AS (
    SELECT *, regexp_replace(trim(lower(nome_empresa), ' '), ' +', ' ', 'g') AS clean_name
    FROM empresas WHERE clean_name <> ''
)
