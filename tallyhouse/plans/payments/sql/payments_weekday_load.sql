WITH
-- include plans/payments/sql/_lines.sql
,
-- include plans/payments/sql/_deliveries.sql
SELECT * FROM payments WHERE run_date NOT IN (SELECT run_date FROM runs WHERE on_weekday)
UNION ALL
SELECT payment_id, user_id, amount, due_date, paid_at, channel, memo, run_date
FROM valid_lines JOIN runs USING (delivery_id) WHERE on_weekday
