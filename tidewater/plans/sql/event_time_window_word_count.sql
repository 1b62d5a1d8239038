-- Sliding-window token counts by send time, with a 10-minute watermark per arrival batch.
WITH lines AS (
    SELECT DISTINCT line_id, source, sent_at, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id
    FROM line_feed
), toks AS (
    SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM lines
), stamped AS (SELECT * FROM toks WHERE sent_at IS NOT NULL),
marks AS (
    SELECT batch_id, max(epoch_us(sent_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm
    FROM (SELECT batch_id, max(sent_at) AS sent_at FROM stamped GROUP BY batch_id)
),
win AS (
    SELECT s.tokens, epoch_us(s.sent_at) // 6000000 - 1 + k.j0 AS j, m.wm
    FROM stamped s JOIN marks m USING (batch_id) CROSS JOIN (SELECT unnest([0, 1]) AS j0) k
)
SELECT make_timestamp(j * 6000000) AS window_start, word, count(*) AS cnt
FROM (SELECT j, unnest(tokens) AS word FROM win WHERE wm IS NULL OR (j + 2) * 6000000 > wm)
GROUP BY ALL
