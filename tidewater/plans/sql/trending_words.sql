-- Words whose window count reached 5 and three times the count two slides earlier.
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
SELECT c.slide_id, c.word, c.cnt, coalesce(p.cnt, 0)::BIGINT AS prev_cnt,
       CASE WHEN coalesce(p.cnt, 0) = 0 THEN NULL ELSE c.cnt / p.cnt END::DOUBLE AS ratio
FROM window_counts c LEFT JOIN window_counts p ON p.word = c.word AND p.slide_id = c.slide_id - 2
WHERE c.cnt >= 5 AND c.cnt >= 3 * coalesce(p.cnt, 0)
