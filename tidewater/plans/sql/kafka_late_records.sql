-- Records more than 60 s behind a record appended earlier to the same partition.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
), p AS (
    SELECT topic, partition, "offset", "timestamp",
           max(epoch_us("timestamp")) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM r
)
SELECT topic, partition, "offset", "timestamp", (prev - epoch_us("timestamp")) // 1000 AS lag_ms
FROM p WHERE prev - epoch_us("timestamp") > 60000000
