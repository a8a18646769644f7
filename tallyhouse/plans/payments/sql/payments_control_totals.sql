WITH
-- include plans/payments/sql/_lines.sql
,
-- include plans/payments/sql/_deliveries.sql
, files AS (
    SELECT run_date, count(payment_id) AS size, sum(amount) AS amount
    FROM runs LEFT JOIN valid_lines USING (delivery_id) WHERE on_weekday GROUP BY ALL
),
production AS (SELECT run_date, count(*) AS size, sum(amount) AS amount FROM payments GROUP BY ALL)
SELECT run_date,
       coalesce(f.size, 0) AS file_rows, coalesce(f.amount, 0)::DECIMAL(22, 2) AS file_amount,
       coalesce(p.size, 0) AS stored_rows, coalesce(p.amount, 0)::DECIMAL(22, 2) AS stored_amount,
       CASE WHEN f.size IS NULL THEN 'no_file'
            WHEN file_rows = stored_rows AND file_amount = stored_amount THEN 'balanced'
            WHEN stored_rows = 0 THEN 'not_loaded' ELSE 'unbalanced' END AS status
FROM files f FULL JOIN production p USING (run_date)
