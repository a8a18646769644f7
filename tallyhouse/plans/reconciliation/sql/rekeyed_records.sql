WITH
-- include plans/reconciliation/sql/_pairs.sql
, matches AS (
    SELECT min(local_id) AS local_id, min(gcp_id) AS gcp_id, count(local_id) AS local_rows, count(gcp_id) AS gcp_rows
    FROM (SELECT *, id AS local_id, NULL AS gcp_id FROM only_local UNION ALL SELECT *, NULL, id FROM only_gcp) unmatched
    GROUP BY code_gender, flag_own_car, flag_own_realty, amt_income_total, name_income_type, days_birth, occupation_type
    HAVING count(DISTINCT unmatched.local_id) = 1 AND count(DISTINCT unmatched.gcp_id) = 1
)
SELECT local_id, gcp_id, sum(local_rows)::BIGINT AS local_rows, sum(gcp_rows)::BIGINT AS gcp_rows
FROM matches GROUP BY ALL
