-- Data lines with the reason they cannot be loaded, and the valid ones parsed.
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                  CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                  FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
              ] END AS f
    FROM payment_lines WHERE line_no > 1
),
judged_lines AS (
    SELECT *, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN line_text = 'payment_id,user_id,amount,due_date,paid_at,channel,memo' THEN 'repeated_header'
        WHEN f IS NULL THEN 'bad_quoting'
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_payment_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{0,18}') THEN 'bad_user_id'
        WHEN NOT regexp_full_match(f[3], '(-?[0-9]{1,10}\.[0-9]{2})?') THEN 'bad_amount'
        WHEN f[4] <> '' AND (length(f[4]) <> 10 OR TRY_CAST(f[4] AS DATE)::VARCHAR IS DISTINCT FROM f[4])
            THEN 'bad_due_date'
        WHEN f[5] <> '' AND (length(f[5]) <> 19 OR TRY_CAST(f[5] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM f[5])
            THEN 'bad_paid_at'
        END AS reason
    FROM split_lines
),
valid_lines AS (
    SELECT delivery_id, file_id, line_no, line_text,
           TRY_CAST(f[1] AS BIGINT) AS payment_id, TRY_CAST(f[2] AS BIGINT) AS user_id,
           TRY_CAST(f[3] AS DECIMAL(12, 2)) AS amount, TRY_CAST(f[4] AS DATE) AS due_date,
           TRY_CAST(f[5] AS TIMESTAMP) AS paid_at, nullif(f[6], '') AS channel, nullif(f[7], '') AS memo
    FROM judged_lines WHERE reason IS NULL
)
