-- Records per decoded key since the start of the subscription.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
)
SELECT utf8_replace(key) AS key_text, count(*) AS records, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM r WHERE topic IN ('wordstream') GROUP BY ALL
