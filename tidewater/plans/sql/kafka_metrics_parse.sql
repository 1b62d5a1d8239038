-- Device readings parsed from the metrics topic, NULL fields where a value does not parse.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
), m AS (
    SELECT partition, "offset", utf8_replace(value) AS v FROM r WHERE topic = 'metrics-raw'
), f AS (
    SELECT partition, "offset", v,
           coalesce(regexp_full_match(v, '[^ ]+ -?[0-9]+ -?[0-9]+'), false) AS shape,
           TRY_CAST(split_part(v, ' ', 2) AS BIGINT) AS e, TRY_CAST(split_part(v, ' ', 3) AS INTEGER) AS rd
    FROM m
), g AS (SELECT *, shape AND e IS NOT NULL AND rd IS NOT NULL AS ok FROM f)
SELECT partition, "offset", CASE WHEN ok THEN split_part(v, ' ', 1) END AS device,
       CASE WHEN ok THEN e END AS event_ms, CASE WHEN ok THEN rd END AS reading, ok AS parsed
FROM g
