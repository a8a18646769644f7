WITH
-- include plans/reconciliation/sql/_sides.sql
SELECT block_width, id_inicio, id_inicio + block_width - 1 AS id_fim,
       sum(local_copies)::BIGINT AS local_rows, sum(gcp_copies)::BIGINT AS gcp_rows
FROM (
    SELECT *, id - (id % block_width + block_width) % block_width AS id_inicio
    FROM balances, unnest([100000000, 1000000, 10000, 100]::BIGINT[]) widths(block_width) WHERE id IS NOT NULL
)
GROUP BY block_width, id_inicio HAVING bool_or(local_copies <> gcp_copies)
