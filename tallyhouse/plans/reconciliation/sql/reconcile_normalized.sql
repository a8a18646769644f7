WITH
-- include plans/reconciliation/sql/_pairs.sql
, judged AS (
    SELECT id,
           [trim(lower(coalesce(text, '')), ' ')
            FOR text IN [l.code_gender, l.flag_own_car, l.flag_own_realty, l.name_income_type, l.occupation_type]]
           = [trim(lower(coalesce(text, '')), ' ')
              FOR text IN [g.code_gender, g.flag_own_car, g.flag_own_realty, g.name_income_type, g.occupation_type]]
           AND coalesce(abs(l.amt_income_total - g.amt_income_total) < 0.005::DOUBLE,
                        l.amt_income_total IS NULL AND g.amt_income_total IS NULL)
           AND l.days_birth IS NOT DISTINCT FROM g.days_birth AS cosmetic
    FROM pairs WHERE rows_differ
)
SELECT id, count(*) FILTER (cosmetic) AS cosmetic_pairs, count(*) FILTER (NOT cosmetic) AS material_pairs
FROM judged GROUP BY id
