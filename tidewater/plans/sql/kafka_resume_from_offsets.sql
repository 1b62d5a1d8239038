-- Subscribed records from each partition's earliest offset on.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
)
SELECT topic, partition, "offset", utf8_replace(value) AS value_text FROM r WHERE topic IN ('wordstream')
