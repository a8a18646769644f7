-- The export lines split into fields, those as wide as their header, and the typed rows among them.
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || sep, '(("([^"]|"")*"|[^"' || sep || ']*)' || sep || ')+') THEN [
                  CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                  FOR raw IN regexp_extract_all(line_text || sep, '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep, 1)
              ] END AS fields
    FROM (SELECT *, CASE side WHEN 'local' THEN ';' WHEN 'gcp' THEN ',' END AS sep FROM application_csv_lines)
),
headers AS (SELECT side, file_id, fields AS header FROM split_lines WHERE line_no = 1 AND fields IS NOT NULL),
full_lines AS (
    SELECT side, file_id, header,
           [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN field END FOR field IN fields] AS texts
    FROM split_lines JOIN headers USING (side, file_id) WHERE line_no > 1 AND len(fields) = len(header)
),
export_rows AS (
    SELECT * REPLACE (TRY_CAST(id AS DECIMAL(20, 1))::BIGINT AS id,
                      TRY_CAST(amt_income_total AS DOUBLE) AS amt_income_total,
                      TRY_CAST(days_birth AS DECIMAL(20, 1))::BIGINT AS days_birth)
    FROM (
        SELECT side,
               texts[list_position(header, 'ID')] AS id,
               texts[list_position(header, 'CODE_GENDER')] AS code_gender,
               texts[list_position(header, 'FLAG_OWN_CAR')] AS flag_own_car,
               texts[list_position(header, 'FLAG_OWN_REALTY')] AS flag_own_realty,
               texts[list_position(header, 'AMT_INCOME_TOTAL')] AS amt_income_total,
               texts[list_position(header, 'NAME_INCOME_TYPE')] AS name_income_type,
               texts[list_position(header, 'DAYS_BIRTH')] AS days_birth,
               texts[list_position(header, 'OCCUPATION_TYPE')] AS occupation_type
        FROM full_lines
    )
    WHERE regexp_full_match(coalesce(id, '0'), '-?[0-9]{1,18}(\.0)?')
      AND regexp_full_match(coalesce(days_birth, '0'), '-?[0-9]{1,18}(\.0)?')
      AND regexp_full_match(coalesce(amt_income_total, '0'), '-?[0-9]{1,18}(\.[0-9]+)?')
)
