-- Runs of a key's records without a pause of more than five minutes.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic IN ('wordstream') AND key IS NOT NULL
), s AS (
    SELECT utf8_replace(key) AS key_text, "timestamp" AS seen_at, utf8_replace(value) AS v FROM r
), t AS (
    SELECT key_text, seen_at, coalesce(len(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN [] ELSE string_split(rtrim(v, ' '), ' ') END), 0) AS tokens,
           coalesce(epoch_us(seen_at) - epoch_us(lag(seen_at) OVER (PARTITION BY key_text ORDER BY seen_at)) > 300000000, true) AS begins
    FROM s
), n AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY key_text ORDER BY seen_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM t
)
SELECT key_text, min(seen_at) AS first_at, max(seen_at) AS last_at, count(*) AS records, sum(tokens)::BIGINT AS tokens
FROM n GROUP BY key_text, session
