-- Every subscribed record with its key's records in earlier batches; more than 100 block it.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", epoch_us("timestamp") // 3000000 AS batch_id, utf8_replace(key) AS key_text
    FROM topic_records WHERE topic IN ('wordstream')
), c AS (
    SELECT key_text, batch_id, count(*) AS n FROM r WHERE key_text IS NOT NULL GROUP BY ALL
), s AS (
    SELECT key_text, batch_id, (sum(n) OVER (PARTITION BY key_text ORDER BY batch_id) - n)::BIGINT AS seen FROM c
)
SELECT topic, partition, "offset", r.batch_id, r.key_text, seen, coalesce(seen > 100, false) AS blocked
FROM r LEFT JOIN s ON s.key_text = r.key_text AND s.batch_id = r.batch_id
