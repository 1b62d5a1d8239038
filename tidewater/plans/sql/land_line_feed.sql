-- Every distinct line with text, unchanged, with its 3 s batch.
SELECT DISTINCT line_id, source, conn_id, seq, sent_at, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id
FROM line_feed
WHERE line IS NOT NULL
