-- Raw lines of every 12 s window sliding every 6 s.
WITH lines AS (
    SELECT DISTINCT line_id, source, sent_at, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id
    FROM line_feed
), toks AS (
    SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM lines
), words AS (
    SELECT line_id, source, batch_id, unnest(tokens) AS word FROM toks
), per_batch AS (
    SELECT batch_id, word, count(*) AS cnt FROM words GROUP BY batch_id, word
), copies AS (
    SELECT batch_id // 2 AS slide_id, line_id, line FROM lines
    UNION ALL
    SELECT batch_id // 2 + 1, line_id, line FROM lines
)
SELECT slide_id, line_id, line FROM copies WHERE slide_id <= (SELECT max(batch_id) // 2 FROM lines)
