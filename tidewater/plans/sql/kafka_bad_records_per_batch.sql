-- Per batch and topic: records with a missing or malformed key or value.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
)
SELECT batch_id, topic, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT utf8_valid(key)) AS bad_keys,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT utf8_valid(value)) AS bad_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values
FROM r GROUP BY ALL
