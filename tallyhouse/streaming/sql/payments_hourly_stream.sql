SELECT date_trunc('hour', paid_at) AS hour_start, channel, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (run_date - paid_at::DATE > 1) AS late_rows
FROM payments WHERE paid_at IS NOT NULL GROUP BY ALL
