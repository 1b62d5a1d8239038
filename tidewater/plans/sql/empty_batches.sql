-- 3 s batches between the first and the last with data in which no line arrived.
WITH b AS (SELECT DISTINCT epoch_us(arrived_at) // 3000000 AS batch_id FROM line_feed),
all_b AS (SELECT unnest(range((SELECT min(batch_id) FROM b), (SELECT max(batch_id) FROM b) + 1)) AS batch_id)
SELECT batch_id, make_timestamp(batch_id * 3000000) AS batch_start FROM all_b WHERE batch_id NOT IN (SELECT batch_id FROM b)
