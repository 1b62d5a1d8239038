-- The ten most frequent words of each window.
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
), slides AS (
    SELECT batch_id // 2 AS slide_id, word, cnt FROM per_batch
    UNION ALL
    SELECT batch_id // 2 + 1, word, cnt FROM per_batch
), window_counts AS (
    SELECT slide_id, word, sum(cnt)::BIGINT AS cnt FROM slides
    WHERE slide_id <= (SELECT max(batch_id) // 2 FROM lines)
    GROUP BY slide_id, word
)
SELECT * FROM (
    SELECT slide_id, CAST(row_number() OVER (PARTITION BY slide_id ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
    FROM window_counts
) WHERE rank <= 10
