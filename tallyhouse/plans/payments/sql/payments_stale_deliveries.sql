WITH contents AS (
    SELECT delivery_id, list(line_text ORDER BY line_text) AS content FROM payment_lines WHERE line_no > 1 GROUP BY ALL
)
SELECT delivery_id, run_date, first_value(delivery_id) OVER alike AS original_id,
       CASE WHEN first_value(run_date) OVER alike = run_date THEN 'resend' ELSE 'stale' END AS kind,
       len(content) AS records
FROM contents JOIN payment_deliveries USING (delivery_id)
WINDOW alike AS (PARTITION BY content ORDER BY run_date, arrived_at, delivery_id)
QUALIFY original_id <> delivery_id
