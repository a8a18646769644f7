WITH
-- include plans/reconciliation/sql/_sides.sql
, counted AS (
    SELECT column_name, text, number, count(*) FILTER (side = 'local') AS l, count(*) FILTER (side = 'gcp') AS g
    FROM column_values JOIN column_list USING (column_name) WHERE is_text OR number IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT column_name,
           abs(l / nullif(sum(l) OVER whole, 0) - g / nullif(sum(g) OVER whole, 0)) AS share_gap,
           abs(sum(l) OVER so_far / nullif(sum(l) OVER whole, 0) - sum(g) OVER so_far / nullif(sum(g) OVER whole, 0))
               AS cumulative_gap
    FROM counted WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY number)
)
SELECT column_name, CASE WHEN is_text THEN 'total_variation' ELSE 'ks' END AS metric,
       CASE WHEN is_text THEN sum(share_gap) / 2 ELSE max(cumulative_gap) END AS distance
FROM column_list LEFT JOIN gaps USING (column_name) WHERE column_name <> 'id' GROUP BY column_name, is_text
