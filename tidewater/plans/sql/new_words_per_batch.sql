-- Each token's first batch and its count in that batch.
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
)
SELECT batch_id, word, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY batch_id) AS rn FROM per_batch
) WHERE rn = 1
