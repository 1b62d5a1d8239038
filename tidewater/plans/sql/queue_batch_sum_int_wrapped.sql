-- Exact batch sum and its 32-bit two's-complement wrap-around.
WITH e AS (SELECT epoch_us(enqueued_at) // 4000000 AS batch_id, dataset_id, enqueued_at, value FROM queue_datasets), s AS (SELECT batch_id, sum(value::BIGINT)::BIGINT AS total FROM e WHERE value IS NOT NULL GROUP BY batch_id)
SELECT batch_id, total, t32::INTEGER AS total32, t32 <> total AS overflowed
FROM (SELECT batch_id, total, ((total::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS t32 FROM s)
