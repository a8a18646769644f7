WITH
-- include plans/payments/sql/_lines.sql
,
-- include plans/payments/sql/_deliveries.sql
SELECT run_date, delivery_id, dayname(run_date) AS day_name,
       CASE WHEN on_weekday THEN 'load' ELSE 'archive' END AS route,
       (SELECT count(*) FROM judged_lines l WHERE l.delivery_id = r.delivery_id) AS records,
       CASE WHEN on_weekday THEN (SELECT count(*) FROM valid_lines l WHERE l.delivery_id = r.delivery_id)
            ELSE (SELECT count(*) FROM payment_lines l WHERE l.delivery_id = r.delivery_id) END AS rows_written
FROM runs r
