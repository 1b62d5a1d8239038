-- Each dataset's sum, numbered in queue order (enqueue time, then id).
WITH d AS (
    SELECT dataset_id, min(enqueued_at) AS enqueued_at, sum(value::BIGINT)::BIGINT AS total, count(*) AS n
    FROM queue_datasets GROUP BY dataset_id
)
SELECT (row_number() OVER (ORDER BY enqueued_at, dataset_id) - 1)::BIGINT AS seq, dataset_id, total, n FROM d
