WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM payment_deliveries
),
seen AS (
    SELECT *,
           (SELECT min(look) FROM generate_series(0, 7200, 300) t(look) WHERE run_date + to_seconds(look) >= arrived_at)
               AS seen_at,
           (SELECT count(*) FROM payment_lines l WHERE l.delivery_id = d.delivery_id AND line_no > 1) AS records
    FROM payment_deliveries d
)
SELECT run_date, count(delivery_id) AS deliveries, min(arrived_at) AS first_arrival,
       CASE WHEN deliveries = 0 THEN 'missing' WHEN count(seen_at) > 0 THEN 'on_time' ELSE 'late' END AS status,
       min(seen_at)::INTEGER AS wait_seconds,
       coalesce(sum(records) FILTER (seen_at IS NOT NULL), 0)::BIGINT AS records_in_time,
       coalesce(sum(records) FILTER (seen_at IS NULL), 0)::BIGINT AS records_after
FROM days LEFT JOIN seen USING (run_date) GROUP BY run_date
