-- Median and 99th percentile per 4 s batch: the smallest value whose rank reaches q n.
WITH e AS (SELECT epoch_us(enqueued_at) // 4000000 AS batch_id, dataset_id, enqueued_at, value FROM queue_datasets), r AS (
    SELECT batch_id, value, row_number() OVER (PARTITION BY batch_id ORDER BY value) AS rk,
           count(*) OVER (PARTITION BY batch_id) AS n
    FROM e WHERE value IS NOT NULL
)
SELECT batch_id, n, min(value) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50, min(value) FILTER (WHERE rk >= ceil(0.99 * n)) AS p99
FROM r GROUP BY batch_id, n
