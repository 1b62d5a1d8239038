-- Offsets read per batch and topic partition.
SELECT epoch_us("timestamp") // 3000000 AS batch_id, topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) AS reads
FROM topic_records GROUP BY ALL
