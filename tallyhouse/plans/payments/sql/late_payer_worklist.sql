WITH
-- include plans/payments/sql/_latest.sql
, marked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS payment_count,
           bool_and(days_late > 0) OVER (PARTITION BY user_id ORDER BY paid_at DESC, payment_id DESC) AS in_streak
    FROM dues WHERE user_id IS NOT NULL
)
SELECT user_id, nome, email, telefone, payment_count, count(*) AS streak,
       sum(amount)::DECIMAL(22, 2) AS streak_amount, max(days_late) AS max_days_late
FROM marked LEFT JOIN usuarios ON id = user_id WHERE in_streak GROUP BY ALL
