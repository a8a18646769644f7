WITH children(child_table, user_id, child_id) AS (
    SELECT 'empresas', usuario_id, id FROM empresas UNION ALL SELECT 'payments', user_id, payment_id FROM payments
)
SELECT child_table, user_id, count(*) AS child_rows, min(child_id) AS first_child_id
FROM children WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM usuarios) GROUP BY ALL
