-- Records per decoded key over 12 s windows sliding every 6 s.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
), s AS (SELECT batch_id, utf8_replace(key) AS key_text FROM r WHERE topic IN ('wordstream')),
slides AS (SELECT batch_id // 2 AS slide_id, key_text FROM s UNION ALL SELECT batch_id // 2 + 1, key_text FROM s)
SELECT slide_id, key_text, count(*) AS records FROM slides
WHERE slide_id <= (SELECT max(batch_id) // 2 FROM s) GROUP BY ALL
