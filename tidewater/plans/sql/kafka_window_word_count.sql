-- Token counts of subscribed values over 12 s windows sliding every 6 s.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
), s AS (SELECT batch_id, utf8_replace(value) AS v FROM r WHERE topic IN ('wordstream')),
w AS (SELECT batch_id, unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN [] ELSE string_split(rtrim(v, ' '), ' ') END) AS word FROM s),
slides AS (SELECT batch_id // 2 AS slide_id, word FROM w UNION ALL SELECT batch_id // 2 + 1, word FROM w)
SELECT slide_id, word, count(*) AS cnt FROM slides
WHERE slide_id <= (SELECT max(batch_id) // 2 FROM r WHERE topic IN ('wordstream')) GROUP BY ALL
