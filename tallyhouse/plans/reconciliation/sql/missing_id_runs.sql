WITH
-- include plans/reconciliation/sql/_sides.sql
, ids AS (
    SELECT side, id, count(*) AS size, count(*) OVER (PARTITION BY id) = 1 AS lacking,
           row_number() OVER (PARTITION BY side ORDER BY id) AS place
    FROM both_sides WHERE id IS NOT NULL GROUP BY side, id
)
SELECT CASE side WHEN 'local' THEN 'AUSENTE_GCP' ELSE 'AUSENTE_LOCAL' END AS tipo_inconsistencia,
       min(id) AS first_id, max(id) AS last_id, count(*) AS id_count, sum(size)::BIGINT AS row_count
FROM (SELECT *, place - row_number() OVER (PARTITION BY side ORDER BY id) AS run FROM ids WHERE lacking)
GROUP BY side, run
