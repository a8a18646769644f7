WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM payments
),
counted AS (
    SELECT run_date, count(payment_id) AS row_count, count(*) FILTER (first_run < run_date) AS seen_before
    FROM days
    LEFT JOIN (SELECT *, min(run_date) OVER (PARTITION BY payment_id) AS first_run FROM payments) USING (run_date)
    WHERE isodow(run_date) <= 5 GROUP BY run_date
),
compared AS (
    SELECT *, (SELECT CASE WHEN count(*) = 4 THEN median(e.row_count) END
               FROM counted e WHERE c.run_date - e.run_date IN (7, 14, 21, 28)) AS baseline
    FROM counted c
)
SELECT *,
       CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high' ELSE 'none' END AS alert
FROM compared
