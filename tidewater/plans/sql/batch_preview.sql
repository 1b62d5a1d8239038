-- First ten word counts per batch by count descending, then word.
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
SELECT * FROM (
    SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM per_batch
) WHERE rank <= 10
