WITH
-- include plans/reconciliation/sql/_pairs.sql
SELECT id,
       l.code_gender AS local_code_gender, g.code_gender AS gcp_code_gender,
       l.amt_income_total AS local_amt_income_total, g.amt_income_total AS gcp_amt_income_total,
       l.days_birth AS local_days_birth, g.days_birth AS gcp_days_birth,
       l.flag_own_car AS local_flag_own_car, g.flag_own_car AS gcp_flag_own_car,
       l.flag_own_realty AS local_flag_own_realty, g.flag_own_realty AS gcp_flag_own_realty,
       l.occupation_type AS local_occupation_type, g.occupation_type AS gcp_occupation_type
FROM pairs WHERE columns_differ
