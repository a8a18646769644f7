SELECT 'user_responses' AS table_name, count(*) AS row_count FROM user_responses
UNION ALL SELECT 'usuarios', count(*) FROM usuarios
UNION ALL SELECT 'empresas', count(*) FROM empresas
UNION ALL SELECT 'payment_deliveries', count(*) FROM payment_deliveries
UNION ALL SELECT 'payment_lines', count(*) FROM payment_lines
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'application_record_local', count(*) FROM application_record_local
UNION ALL SELECT 'application_record_gcp', count(*) FROM application_record_gcp
UNION ALL SELECT 'application_csv_lines', count(*) FROM application_csv_lines
