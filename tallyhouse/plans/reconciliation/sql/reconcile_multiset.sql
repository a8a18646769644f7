WITH
-- include plans/reconciliation/sql/_sides.sql
SELECT * FROM balances WHERE local_copies <> gcp_copies
