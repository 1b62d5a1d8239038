-- Words whose count in an already published batch a later file raises, before and after it.
WITH d AS (
    SELECT line_id, drop_id, max(landed_at) OVER (PARTITION BY drop_id) AS landed_at FROM line_drops
), l AS (
    SELECT DISTINCT line_id, line, epoch_us(arrived_at) // 3000000 AS batch_id FROM line_feed
), f AS (
    SELECT l.*, landed_at, drop_id FROM l JOIN d USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY landed_at, drop_id) = 1
), p AS (
    SELECT *, first_value(drop_id) OVER (PARTITION BY batch_id ORDER BY landed_at, drop_id) AS first_drop FROM f
), w AS (
    SELECT batch_id, drop_id, landed_at, first_drop,
           unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM p
), c AS (
    SELECT batch_id, word, drop_id, landed_at, first_drop, count(*) AS added FROM w GROUP BY ALL
), r AS (
    SELECT *, sum(added) OVER (PARTITION BY batch_id, word ORDER BY landed_at, drop_id) AS after FROM c
)
SELECT drop_id, batch_id, word, (after - added)::BIGINT AS prev_cnt, after::BIGINT AS cnt FROM r WHERE drop_id <> first_drop
