WITH
-- include plans/payments/sql/_deliveries.sql
SELECT delivery_id, run_date, dayname(run_date) AS day_name, strftime(run_date, '%Y%m%d') AS run_key,
       CASE WHEN isodow(run_date) <= 5 THEN 'load' ELSE 'archive' END AS route,
       delivery_id IN (SELECT delivery_id FROM runs) AS is_current,
       (SELECT count(*) FROM payment_lines l WHERE l.delivery_id = d.delivery_id AND line_no > 1) AS records
FROM payment_deliveries d
