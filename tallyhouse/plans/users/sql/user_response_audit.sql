WITH
-- include plans/users/sql/_records.sql
, counted AS (
    SELECT *,
           (SELECT count(*) FROM elements e WHERE e.response_id = r.response_id) AS size,
           (SELECT count(DISTINCT record_pos) FROM faults f WHERE f.response_id = r.response_id) AS bad
    FROM envelopes r
)
SELECT response_id,
       coalesce(fault, CASE WHEN bad > 0 THEN 'bad_record' ELSE 'accepted' END) AS outcome,
       CASE WHEN fault IS NULL THEN size END AS records,
       CASE WHEN fault IS NULL THEN bad END AS bad_records
FROM counted
