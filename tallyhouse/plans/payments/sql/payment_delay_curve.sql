WITH
-- include plans/payments/sql/_latest.sql
, points AS (
    SELECT date_trunc('month', due_date)::DATE AS due_month, days_late, count(*) AS payment_count,
           sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM dues GROUP BY ALL
)
SELECT *, (sum(total_amount) OVER (PARTITION BY due_month ORDER BY days_late))::DOUBLE
          / (sum(total_amount) OVER (PARTITION BY due_month))::DOUBLE AS cumulative_share
FROM points
