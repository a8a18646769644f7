WITH
-- include plans/payments/sql/_latest.sql
SELECT date_trunc('month', run_date)::DATE AS run_month, nome_empresa, count(*) AS payment_count,
       count(DISTINCT user_id) AS payers, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM latest LEFT JOIN (FROM empresas QUALIFY id = max(id) OVER (PARTITION BY usuario_id)) ON usuario_id = user_id
GROUP BY ALL
