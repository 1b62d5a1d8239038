-- Token counts of values per batch and topic.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
), s AS (SELECT batch_id, topic, utf8_replace(value) AS v FROM r),
w AS (SELECT batch_id, topic, unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN [] ELSE string_split(rtrim(v, ' '), ' ') END) AS word FROM s)
SELECT batch_id, topic, word, count(*) AS cnt FROM w GROUP BY ALL
