-- Sum and element count of all datasets pending in each 4 s batch.
WITH e AS (SELECT epoch_us(enqueued_at) // 4000000 AS batch_id, dataset_id, enqueued_at, value FROM queue_datasets)
SELECT batch_id, sum(value::BIGINT)::BIGINT AS total, count(*) AS n FROM e GROUP BY batch_id
