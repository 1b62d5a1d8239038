-- Records read more than once per topic partition.
WITH o AS (SELECT topic, partition, "offset", count(*) AS reads FROM topic_records GROUP BY ALL)
SELECT topic, partition, sum(reads)::BIGINT AS reads, count(*) AS records, count(*) FILTER (WHERE reads > 1) AS repeated,
       (sum(reads) - count(*))::BIGINT AS extra_reads
FROM o GROUP BY ALL
