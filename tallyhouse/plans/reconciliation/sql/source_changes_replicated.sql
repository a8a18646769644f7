WITH
-- include plans/reconciliation/sql/_exports.sql
, versions AS (
    SELECT DISTINCT id, side, [nullif(text, '') FOR text IN [code_gender, flag_own_car, flag_own_realty,
        CASE WHEN amt_income_total = 0 THEN '0' ELSE amt_income_total::VARCHAR END,
        name_income_type, days_birth::VARCHAR, occupation_type]] AS texts
    FROM (FROM export_rows UNION ALL SELECT 'old', * FROM application_record_local) WHERE id IS NOT NULL
),
row_sets AS (
    SELECT id, list(texts ORDER BY texts) FILTER (side = 'old') AS old_rows,
           list(texts ORDER BY texts) FILTER (side = 'local') AS new_rows,
           list(texts ORDER BY texts) FILTER (side = 'gcp') AS copied_rows
    FROM versions GROUP BY id
)
SELECT id,
       CASE WHEN old_rows IS NULL THEN 'insert' WHEN new_rows IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       coalesce(CASE WHEN change_type = 'update' THEN array_to_string(list_filter(
           ['code_gender', 'flag_own_car', 'flag_own_realty', 'amt_income_total', 'name_income_type', 'days_birth',
            'occupation_type'],
           lambda name, i: list_sort(list_distinct([coalesce(r[i], '') FOR r IN old_rows]))
                           <> list_sort(list_distinct([coalesce(r[i], '') FOR r IN new_rows]))
       ), ',') END, '') AS changed_columns,
       copied_rows IS NOT DISTINCT FROM new_rows AS replicated
FROM row_sets WHERE old_rows IS DISTINCT FROM new_rows
