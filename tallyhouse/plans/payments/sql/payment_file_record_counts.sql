WITH
-- include plans/payments/sql/_lines.sql
SELECT l.delivery_id, file_id, count(*) - 1 AS records,
       count(*) FILTER (line_no > 1 AND l.line_text = '') AS blank_lines, count(payment_id) AS valid_lines
FROM payment_lines l LEFT JOIN valid_lines USING (file_id, line_no) GROUP BY ALL
