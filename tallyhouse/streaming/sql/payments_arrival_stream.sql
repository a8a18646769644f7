WITH
-- include plans/payments/sql/_lines.sql
, routed AS (
    SELECT l.delivery_id, file_id, line_no, run_date, isodow(run_date) <= 5 AS on_weekday, payment_id, amount
    FROM payment_lines l JOIN payment_deliveries USING (delivery_id) LEFT JOIN valid_lines USING (file_id, line_no)
)
SELECT delivery_id, file_id, run_date, CASE WHEN on_weekday THEN 'load' ELSE 'archive' END AS route,
       count(payment_id) FILTER (on_weekday) AS loaded_rows,
       coalesce(sum(amount) FILTER (on_weekday), 0)::DECIMAL(22, 2) AS loaded_amount,
       count(*) FILTER (on_weekday AND payment_id IS NULL AND line_no > 1) AS quarantined_lines,
       count(*) FILTER (NOT on_weekday) AS archived_lines
FROM routed GROUP BY ALL
