WITH
-- include plans/payments/sql/_lines.sql
SELECT DISTINCT payment_id, user_id, amount, due_date, paid_at FROM valid_lines
