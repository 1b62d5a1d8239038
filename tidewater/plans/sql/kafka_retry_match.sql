-- Every retried record with the latest original of its key from the ten minutes before.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records
), o AS (
    SELECT key, partition, "offset", "timestamp" FROM r WHERE topic = 'wordstream' AND key IS NOT NULL
), m AS (
    SELECT a.partition, a."offset", a."timestamp", o.partition AS orig_partition, o."offset" AS orig_offset, o."timestamp" AS orig_timestamp,
           row_number() OVER (PARTITION BY a.partition, a."offset" ORDER BY o."timestamp" DESC NULLS LAST, o.partition DESC, o."offset" DESC) AS place
    FROM r a LEFT JOIN o ON o.key = a.key AND epoch_us(a."timestamp") - epoch_us(o."timestamp") BETWEEN 0 AND 600000000
    WHERE a.topic = 'wordstream-retry'
)
SELECT partition, "offset", "timestamp", orig_partition, orig_offset, orig_timestamp,
       (epoch_us("timestamp") - epoch_us(orig_timestamp)) // 1000 AS wait_ms
FROM m WHERE place = 1
