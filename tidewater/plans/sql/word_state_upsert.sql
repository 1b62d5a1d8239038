-- Per-word state after every batch was merged: total, first and last batch, batches with the word.
WITH lines AS (
    SELECT DISTINCT line_id, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id FROM line_feed
), words AS (
    SELECT batch_id, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM lines
)
SELECT word, count(*) AS cnt, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(DISTINCT batch_id) AS batches
FROM words GROUP BY word
