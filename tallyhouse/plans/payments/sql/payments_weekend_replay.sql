WITH
-- include plans/payments/sql/_lines.sql
,
-- include plans/payments/sql/_deliveries.sql
, delivered AS (FROM valid_lines JOIN runs USING (delivery_id))
SELECT payment_id, user_id, amount, due_date, paid_at, channel, memo,
       d.run_date AS archived_date, d.run_date + (8 - isodow(d.run_date))::INTEGER AS run_date
FROM delivered d
WHERE NOT on_weekday
  AND payment_id NOT IN (SELECT payment_id FROM payments UNION SELECT payment_id FROM delivered WHERE on_weekday)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY d.run_date DESC, file_id DESC, line_no DESC) = 1
