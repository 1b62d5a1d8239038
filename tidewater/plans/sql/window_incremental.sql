-- Window counts with a true inverse: C(k) - C(k-2), from each word's first slide to the horizon.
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
), h AS (SELECT max(batch_id) // 2 AS h FROM lines), firsts AS (
    SELECT word, min(batch_id) // 2 AS f FROM per_batch GROUP BY word
), grid AS (
    SELECT word, unnest(range(f, (SELECT h FROM h) + 1)) AS slide_id FROM firsts
)
SELECT g.slide_id, g.word, coalesce(sum(p.cnt), 0)::BIGINT AS cnt
FROM grid g LEFT JOIN per_batch p ON p.word = g.word AND p.batch_id BETWEEN 2 * g.slide_id - 2 AND 2 * g.slide_id + 1
GROUP BY g.slide_id, g.word
