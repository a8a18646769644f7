WITH
-- include plans/payments/sql/_lines.sql
,
-- include plans/payments/sql/_deliveries.sql
,
-- include plans/payments/sql/_latest.sql
, batch AS (
    SELECT payment_id, user_id, amount, due_date, paid_at, channel, memo, run_date
    FROM valid_lines JOIN runs USING (delivery_id) WHERE on_weekday
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY run_date DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, CASE WHEN payment_id IN (SELECT payment_id FROM latest) THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM batch
UNION ALL
SELECT *, 'kept' FROM latest ANTI JOIN batch USING (payment_id)
