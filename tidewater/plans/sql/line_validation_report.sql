-- Defect flags of every distinct line.
WITH lines AS (
    SELECT DISTINCT line_id, source, sent_at, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id
    FROM line_feed
), toks AS (
    SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM lines
), f AS (
    SELECT line_id, source, line,
           line IS NOT NULL AND line <> '' AND rtrim(line, ' ') = '' AS blank
    FROM lines
)
SELECT line_id, source, line IS NULL AS is_null,
       coalesce(line = '', false) AS is_empty,
       coalesce(blank, false) AS is_blank,
       coalesce(NOT blank AND (starts_with(line, ' ') OR ends_with(line, ' ')), false) AS has_edge_space,
       coalesce(NOT blank AND contains(line, '  '), false) AS has_double_space,
       coalesce(regexp_matches(line, '[\x00-\x1f\x7f-\x9f]'), false) AS has_control,
       coalesce(contains(line, chr(160)) OR contains(line, chr(8203)), false) AS has_invisible,
       length(line)::BIGINT AS n_chars,
       coalesce(length(line) > 10000, false) AS is_long
FROM f
