"""Table schemas for the payments job."""

from tallyhouse.sources.datasets import Dataset

# One row per delivery of the daily export. A run date may have none, or several where later ones are corrections.
DELIVERIES = Dataset(
    "payment_deliveries", "delivery_id bigint, run_date date, arrived_at timestamp_ntz"
)

# One row per physical line of a delivered file. Line 1 is the header.
LINES = Dataset(
    "payment_lines",
    "file_id bigint, line_no bigint, delivery_id bigint, line_text string",
)

PAYMENT_SCHEMA = (
    "payment_id bigint, user_id bigint, amount decimal(12,2), due_date date, paid_at timestamp_ntz, "
    "channel string, memo string"
)
PRODUCTION = Dataset("payments", f"{PAYMENT_SCHEMA}, run_date date")
QUARANTINE = Dataset(
    "payments_quarantine",
    "file_id bigint, line_no bigint, reason string, line_text string, run_date date",
)
ARCHIVE = Dataset(
    "payments_archive",
    "archive_name string, file_id bigint, line_no bigint, line_text string, run_key string",
)

# Sort order for deduplicating a payment's delivered lines; the last line is kept.
DELIVERY_ORDER = ["run_date", "file_id", "line_no"]

# Sort order for deduplicating a payment's production rows; the last row is kept.
VERSION_ORDER = [
    "run_date",
    "amount",
    "paid_at",
    "user_id",
    "due_date",
    "channel",
    "memo",
]
