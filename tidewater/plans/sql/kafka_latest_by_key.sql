-- Newest record of every key and partition, without keys whose newest record is a tombstone.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic IN ('wordstream') AND key IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER k AS updates, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS place
    FROM r WINDOW k AS (PARTITION BY topic, partition, key)
)
SELECT topic, partition, key, "offset", "timestamp", utf8_replace(value) AS value_text, updates
FROM ranked WHERE place = 1 AND value IS NOT NULL
