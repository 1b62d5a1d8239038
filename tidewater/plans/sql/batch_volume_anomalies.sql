-- Batches whose line count per source strays over 4 deviations from its previous 100 batches.
WITH lines AS (
    SELECT DISTINCT line_id, source, sent_at, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id
    FROM line_feed
), toks AS (
    SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM lines
), c AS (SELECT source, batch_id, count(*) AS lines FROM lines GROUP BY ALL),
s AS (SELECT source, unnest(range(min(batch_id), max(batch_id) + 1)) AS batch_id FROM c GROUP BY source),
dense AS (SELECT s.source, s.batch_id, coalesce(c.lines, 0) AS lines FROM s LEFT JOIN c USING (source, batch_id)),
st AS (
    SELECT batch_id, source, lines,
           count(*) OVER w AS n, avg(lines) OVER w AS mean, stddev_pop(lines) OVER w AS stddev
    FROM dense WINDOW w AS (PARTITION BY source ORDER BY batch_id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
)
SELECT batch_id, source, lines::BIGINT AS lines, mean::DOUBLE AS mean, stddev::DOUBLE AS stddev, ((lines - mean) / stddev)::DOUBLE AS z
FROM st WHERE n = 100 AND stddev > 0 AND abs(lines - mean) > 4 * stddev
