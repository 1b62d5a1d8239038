-- The sensor table's rows plus one row per device reading that parses.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") utf8_replace(value) AS v FROM topic_records WHERE topic = 'metrics-raw'
), f AS (
    SELECT split_part(v, ' ', 1) AS id, TRY_CAST(split_part(v, ' ', 2) AS BIGINT) AS ts, TRY_CAST(split_part(v, ' ', 3) AS INTEGER) AS reading
    FROM r WHERE regexp_full_match(v, '[^ ]+ -?[0-9]+ -?[0-9]+')
)
SELECT id, ts, reading FROM sensor
UNION ALL
SELECT id, ts, reading FROM f WHERE ts IS NOT NULL AND reading IS NOT NULL
