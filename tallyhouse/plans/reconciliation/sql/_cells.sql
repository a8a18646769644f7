-- One row per pair and column.
cells(id, column_name, local_text, gcp_text, local_number, gcp_number) AS (
    SELECT id, 'code_gender', l.code_gender, g.code_gender, NULL, NULL FROM pairs
    UNION ALL SELECT id, 'flag_own_car', l.flag_own_car, g.flag_own_car, NULL, NULL FROM pairs
    UNION ALL SELECT id, 'flag_own_realty', l.flag_own_realty, g.flag_own_realty, NULL, NULL FROM pairs
    UNION ALL SELECT id, 'amt_income_total', NULL, NULL, l.amt_income_total, g.amt_income_total FROM pairs
    UNION ALL SELECT id, 'name_income_type', l.name_income_type, g.name_income_type, NULL, NULL FROM pairs
    UNION ALL SELECT id, 'days_birth', NULL, NULL, l.days_birth, g.days_birth FROM pairs
    UNION ALL SELECT id, 'occupation_type', l.occupation_type, g.occupation_type, NULL, NULL FROM pairs
)
