-- Every known token's running total after every batch up to the last.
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
), running AS (
    SELECT batch_id, word, sum(cnt) OVER (PARTITION BY word ORDER BY batch_id)::BIGINT AS cnt,
           coalesce(lead(batch_id) OVER (PARTITION BY word ORDER BY batch_id) - 1, (SELECT max(batch_id) FROM lines)) AS upto
    FROM per_batch
)
SELECT unnest(range(batch_id, upto + 1)) AS batch_id, word, cnt FROM running
