WITH
-- include plans/payments/sql/_deliveries.sql
SELECT strftime(run_date, '%Y%m%d') AS run_key, 'pagamentos_d-1_' || run_key || '.csv' AS archive_name,
       file_id, line_no, line_text
FROM payment_lines JOIN runs USING (delivery_id) WHERE NOT on_weekday
