-- Sum and count of queued values over four 4 s batches, every two batches.
WITH e AS (SELECT epoch_us(enqueued_at) // 4000000 AS batch_id, dataset_id, enqueued_at, value FROM queue_datasets), slides AS (
    SELECT batch_id // 2 AS slide_id, value FROM e UNION ALL SELECT batch_id // 2 + 1, value FROM e
)
SELECT slide_id, sum(value::BIGINT)::BIGINT AS total, count(*) AS n FROM slides
WHERE slide_id <= (SELECT max(batch_id) // 2 FROM e) GROUP BY slide_id
