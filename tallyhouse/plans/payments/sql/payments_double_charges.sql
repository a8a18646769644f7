WITH
-- include plans/payments/sql/_latest.sql
, gaps AS (
    SELECT *, lag(payment_id) OVER alike AS previous_id, epoch_us(paid_at) - epoch_us(lag(paid_at) OVER alike) AS micros
    FROM latest WHERE user_id IS NOT NULL AND paid_at IS NOT NULL AND amount > 0
    WINDOW alike AS (PARTITION BY user_id, amount ORDER BY paid_at, payment_id)
)
SELECT payment_id, user_id, amount, paid_at, previous_id, micros // 1000000 AS gap_seconds
FROM gaps WHERE micros <= 600000000
