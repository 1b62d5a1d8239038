-- Per-token score halving every 200 batches, as of the last batch.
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
SELECT word, sum(cnt * pow(2.0, -((SELECT max(batch_id) FROM lines) - batch_id) / 200.0))::DOUBLE AS score, sum(cnt)::BIGINT AS cnt
FROM per_batch GROUP BY word
