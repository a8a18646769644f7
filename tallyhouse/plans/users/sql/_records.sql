-- Responses, the elements of their arrays, the faults of those, and the records of accepted responses.
envelopes AS (
    SELECT response_id, fetched_at, doc,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'bad_json'
                WHEN json_type(doc, '$.users') NOT IN ('NULL', 'ARRAY') THEN 'bad_envelope' END AS fault
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM user_responses)
),
elements AS (
    SELECT response_id, fetched_at, unnest(items) AS element, (generate_subscripts(items, 1) - 1)::INTEGER AS record_pos
    FROM (SELECT *, json_extract(doc, '$.users[*]') AS items FROM envelopes WHERE fault IS NULL)
),
required(field_path, kind) AS (
    VALUES ('id', 'BIGINT'), ('firstName', 'VARCHAR'), ('lastName', 'VARCHAR'), ('email', 'VARCHAR'),
           ('age', 'BIGINT'), ('gender', 'VARCHAR'), ('phone', 'VARCHAR'), ('company', 'OBJECT'),
           ('company.name', 'VARCHAR'), ('company.title', 'VARCHAR'), ('company.department', 'VARCHAR')
),
checked AS (
    SELECT response_id, record_pos, field_path, json_type(element, '$.' || field_path) AS found,
           CASE WHEN found IS NULL THEN 'absent'
                WHEN found = 'NULL' THEN CASE WHEN field_path IN ('id', 'company') THEN 'null_value' END
                WHEN replace(found, 'UBIGINT', 'BIGINT') <> kind THEN 'wrong_type'
                WHEN kind = 'BIGINT' AND TRY_CAST(json_extract_string(element, '$.' || field_path) AS BIGINT) IS NULL
                    THEN 'wrong_type' END AS problem
    FROM elements, required
    WHERE json_type(element) = 'OBJECT'
      AND (field_path NOT LIKE 'company.%' OR json_type(element, '$.company') = 'OBJECT')
),
faults AS (
    SELECT response_id, record_pos, field_path, problem FROM checked WHERE problem IS NOT NULL
    UNION ALL
    SELECT response_id, record_pos, 'record', 'wrong_type'
    FROM elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
),
records AS (
    SELECT response_id, fetched_at, record_pos,
           row_number() OVER (ORDER BY fetched_at, response_id, record_pos) AS load_no,
           TRY_CAST(element ->> '$.id' AS BIGINT) AS id,
           coalesce(element ->> '$.firstName', 'None') || ' ' || coalesce(element ->> '$.lastName', 'None') AS nome,
           element ->> '$.email' AS email,
           TRY_CAST(element ->> '$.age' AS BIGINT) AS idade,
           element ->> '$.gender' AS genero,
           element ->> '$.phone' AS telefone,
           element ->> '$.company.name' AS nome_empresa,
           element ->> '$.company.title' AS cargo,
           element ->> '$.company.department' AS departamento
    FROM elements ANTI JOIN faults USING (response_id)
),
last_records AS (SELECT * FROM records QUALIFY load_no = max(load_no) OVER (PARTITION BY id))
