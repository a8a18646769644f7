-- Each run date's last delivery.
runs AS (
    SELECT run_date, delivery_id, isodow(run_date) <= 5 AS on_weekday FROM payment_deliveries
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY arrived_at DESC, delivery_id DESC) = 1
)
