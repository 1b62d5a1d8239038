-- Per batch, counts of key labels and of value tokens of the subscribed records.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
), s AS (SELECT batch_id, key, utf8_replace(value) AS v FROM r WHERE topic IN ('wordstream')),
items AS (
    SELECT batch_id, 'label' AS branch, 'KEY====>' || coalesce(utf8_replace(key), 'null') AS item FROM s
    UNION ALL
    SELECT batch_id, 'word', unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN [] ELSE string_split(rtrim(v, ' '), ' ') END) FROM s
)
SELECT batch_id, branch, item, count(*) AS cnt FROM items GROUP BY ALL
