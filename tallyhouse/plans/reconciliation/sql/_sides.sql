-- The rows of both copies, and their values column by column.
both_sides AS (
    SELECT 'local' AS side, * FROM application_record_local UNION ALL SELECT 'gcp', * FROM application_record_gcp
),
balances AS (
    SELECT * EXCLUDE (side),
           count(*) FILTER (side = 'local') AS local_copies, count(*) FILTER (side = 'gcp') AS gcp_copies
    FROM both_sides GROUP BY ALL
),
column_list(column_name, is_text) AS (
    VALUES ('id', false), ('code_gender', true), ('flag_own_car', true), ('flag_own_realty', true),
           ('amt_income_total', false), ('name_income_type', true), ('days_birth', false), ('occupation_type', true)
),
column_values AS (
    SELECT side, column_name,
           CASE column_name WHEN 'code_gender' THEN code_gender WHEN 'flag_own_car' THEN flag_own_car
                WHEN 'flag_own_realty' THEN flag_own_realty WHEN 'name_income_type' THEN name_income_type
                WHEN 'occupation_type' THEN occupation_type END AS text,
           CASE column_name WHEN 'id' THEN id WHEN 'amt_income_total' THEN amt_income_total
                WHEN 'days_birth' THEN days_birth END AS number
    FROM both_sides, column_list
)
