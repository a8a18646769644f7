WITH
-- include plans/reconciliation/sql/_pairs.sql
SELECT id,
       CASE WHEN (l.code_gender IS NULL) <> (g.code_gender IS NULL)
              OR (l.amt_income_total IS NULL) <> (g.amt_income_total IS NULL)
              OR (l.days_birth IS NULL) <> (g.days_birth IS NULL)
              OR (l.flag_own_car IS NULL) <> (g.flag_own_car IS NULL)
              OR (l.flag_own_realty IS NULL) <> (g.flag_own_realty IS NULL) THEN 'null_against_value'
            WHEN l.occupation_type IS DISTINCT FROM g.occupation_type THEN 'blank_occupation'
            ELSE 'uncompared_column' END AS cause,
       count(*) AS pairs
FROM pairs WHERE rows_differ AND NOT columns_differ GROUP BY ALL
