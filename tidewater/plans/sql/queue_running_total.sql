-- Running total after every 4 s batch from the first to the last, empty ones included.
WITH e AS (SELECT epoch_us(enqueued_at) // 4000000 AS batch_id, dataset_id, enqueued_at, value FROM queue_datasets), t AS (SELECT batch_id, coalesce(sum(value::BIGINT), 0) AS total FROM e GROUP BY batch_id),
all_b AS (SELECT unnest(range((SELECT min(batch_id) FROM t), (SELECT max(batch_id) FROM t) + 1)) AS batch_id)
SELECT a.batch_id, coalesce(t.total, 0)::BIGINT AS total,
       sum(coalesce(t.total, 0)) OVER (ORDER BY a.batch_id)::BIGINT AS running
FROM all_b a LEFT JOIN t USING (batch_id)
