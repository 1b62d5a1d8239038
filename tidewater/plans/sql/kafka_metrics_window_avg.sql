-- Per device and 12 s event-time window sliding every 6 s: count, mean, min and max reading.
WITH r AS (
    SELECT DISTINCT ON (topic, partition, "offset") *, epoch_us("timestamp") // 3000000 AS batch_id
    FROM topic_records
), m AS (
    SELECT utf8_replace(value) AS v FROM r WHERE topic = 'metrics-raw'
), f AS (
    SELECT split_part(v, ' ', 1) AS device, TRY_CAST(split_part(v, ' ', 2) AS BIGINT) AS e, TRY_CAST(split_part(v, ' ', 3) AS INTEGER) AS rd
    FROM m WHERE coalesce(regexp_full_match(v, '[^ ]+ -?[0-9]+ -?[0-9]+'), false)
), ok AS (SELECT * FROM f WHERE e IS NOT NULL AND rd IS NOT NULL),
w AS (
    SELECT device, rd, floor(e / 6000)::BIGINT - 1 AS j FROM ok
    UNION ALL
    SELECT device, rd, floor(e / 6000)::BIGINT FROM ok
)
SELECT device, make_timestamp(j * 6000000) AS window_start, count(*) AS n, avg(rd)::DOUBLE AS avg_reading,
       min(rd) AS min_reading, max(rd) AS max_reading
FROM w GROUP BY device, j
