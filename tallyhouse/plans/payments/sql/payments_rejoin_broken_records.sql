WITH ends AS (
    SELECT *, sum(length(line_text) - length(replace(line_text, '"', '')))
                  OVER (PARTITION BY file_id ORDER BY line_no) % 2 = 0 AS ends_record
    FROM payment_lines WHERE line_no > 1
),
numbered AS (
    SELECT *, count(*) FILTER (ends_record) OVER (PARTITION BY file_id ORDER BY line_no) - ends_record::INT AS record_no
    FROM ends
)
SELECT file_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       string_agg(line_text, chr(10) ORDER BY line_no) AS record_text, bool_or(ends_record) AS closed
FROM numbered GROUP BY file_id, record_no HAVING count(*) > 1
