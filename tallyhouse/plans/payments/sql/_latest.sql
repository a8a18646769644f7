-- Each payment's latest version, and those of them that settle a due.
latest AS (
    FROM payments
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY run_date DESC, amount DESC NULLS LAST, paid_at DESC NULLS LAST, user_id DESC NULLS LAST,
                 due_date DESC NULLS LAST, channel DESC NULLS LAST, memo DESC NULLS LAST
    ) = 1
),
dues AS (
    SELECT *, greatest(paid_at::DATE - due_date, 0)::INTEGER AS days_late
    FROM latest WHERE due_date IS NOT NULL AND paid_at IS NOT NULL AND amount > 0
)
