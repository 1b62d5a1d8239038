-- Per batch and source, lines that arrived more than 30 s after they were sent.
WITH lines AS (
    SELECT DISTINCT line_id, source, sent_at, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id
    FROM line_feed
), toks AS (
    SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM lines
), lag AS (SELECT batch_id, source, sent_at, epoch_us(arrived_at) - epoch_us(sent_at) AS lag_us FROM lines)
SELECT batch_id, source, count(*) FILTER (WHERE lag_us > 30000000) AS late_lines,
       max(lag_us // 1000) FILTER (WHERE lag_us > 30000000) AS max_lag_ms,
       count(sent_at) AS stamped_lines
FROM lag GROUP BY ALL HAVING count(*) FILTER (WHERE lag_us > 30000000) > 0
