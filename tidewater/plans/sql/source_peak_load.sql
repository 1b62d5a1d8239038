-- Per source and batch, the load and its extremes over the last 200 batches.
WITH l AS (
    SELECT DISTINCT line_id, source, epoch_us(arrived_at) // 3000000 AS batch_id FROM line_feed
), n AS (
    SELECT source, batch_id, count(*) AS lines FROM l GROUP BY ALL
), s AS (
    SELECT source, unnest(range(min(batch_id), (SELECT max(batch_id) + 1 FROM l))) AS batch_id FROM n GROUP BY source
), d AS (
    SELECT source, batch_id, coalesce(lines, 0) AS lines FROM s LEFT JOIN n USING (source, batch_id)
)
SELECT source, batch_id, lines, max(lines) OVER w AS peak, min(lines) OVER w AS low,
       (max(lines * 100000000000 + batch_id) OVER w) % 100000000000 AS peak_batch
FROM d WINDOW w AS (PARTITION BY source ORDER BY batch_id ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
