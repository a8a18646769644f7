WITH
-- include plans/payments/sql/_lines.sql
, steps AS (
    SELECT delivery_id, run_date,
           lag(delivery_id) OVER (PARTITION BY run_date ORDER BY arrived_at, delivery_id) AS previous_id
    FROM payment_deliveries QUALIFY previous_id IS NOT NULL
),
held AS (
    SELECT delivery_id AS holder, payment_id, list(line_text ORDER BY line_text) AS texts, sum(amount) AS amount
    FROM valid_lines GROUP BY ALL
)
SELECT delivery_id, payment_id, run_date, previous_id,
       CASE WHEN earlier.texts IS NULL THEN 'added' WHEN later.texts IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       (coalesce(later.amount, 0) - coalesce(earlier.amount, 0))::DECIMAL(22, 2) AS amount_delta
FROM (FROM steps JOIN held ON holder = delivery_id) later
FULL JOIN (FROM steps JOIN held ON holder = previous_id) earlier USING (delivery_id, payment_id, run_date, previous_id)
WHERE later.texts IS DISTINCT FROM earlier.texts
