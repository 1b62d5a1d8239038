-- The sensor table's rows plus one exporter row per token occurrence of every distinct line.
WITH lines AS (
    SELECT DISTINCT line_id, arrived_at, line FROM line_feed
), words AS (
    SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM lines
)
SELECT id, ts, reading FROM sensor
UNION ALL
SELECT word AS id, CAST(1607527992000 AS BIGINT) AS ts, CAST(70 AS INTEGER) AS reading FROM words
