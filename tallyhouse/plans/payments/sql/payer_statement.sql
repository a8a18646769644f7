WITH
-- include plans/payments/sql/_latest.sql
SELECT payment_id, user_id, nome, row_number() OVER payer AS entry_no, paid_at, amount,
       (sum(amount) OVER payer)::DECIMAL(22, 2) AS running_total
FROM latest LEFT JOIN usuarios ON id = user_id
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND paid_at IS NOT NULL
WINDOW payer AS (PARTITION BY user_id ORDER BY paid_at, payment_id)
