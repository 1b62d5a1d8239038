-- Per topic and 3 s batch: partitions read, records, the busiest partition's records, and max over mean.
WITH r AS (
    SELECT DISTINCT topic, partition, "offset", "timestamp", epoch_us("timestamp") // 3000000 AS batch_id FROM topic_records
), per_partition AS (
    SELECT topic, batch_id, partition, count(*) AS n FROM r GROUP BY ALL
)
SELECT topic, batch_id, count(*) AS partitions, CAST(sum(n) AS BIGINT) AS records, max(n) AS max_partition_records,
       CAST(max(n) * count(*) / sum(n) AS DOUBLE) AS skew
FROM per_partition GROUP BY topic, batch_id
