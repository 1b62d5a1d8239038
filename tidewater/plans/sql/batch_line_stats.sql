-- Per batch and source: rows, distinct lines, NULL lines, tokens, empty tokens, characters.
WITH lines AS (
    SELECT DISTINCT line_id, source, sent_at, arrived_at, line, epoch_us(arrived_at) // 3000000 AS batch_id
    FROM line_feed
), toks AS (
    SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
    FROM lines
), raw AS (
    SELECT epoch_us(arrived_at) // 3000000 AS batch_id, source, count(*) AS rows FROM line_feed GROUP BY ALL
), per AS (
    SELECT batch_id, source, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
           coalesce(sum(len(tokens)), 0) AS tokens,
           coalesce(sum(len(list_filter(tokens, lambda t: t = ''))), 0) AS empty_tokens,
           coalesce(sum(length(line)), 0) AS chars
    FROM toks GROUP BY ALL
)
SELECT r.batch_id, r.source, r.rows, p.lines, p.null_lines, p.tokens::BIGINT AS tokens,
       p.empty_tokens::BIGINT AS empty_tokens, p.chars::BIGINT AS chars
FROM raw r JOIN per p ON p.batch_id = r.batch_id AND p.source IS NOT DISTINCT FROM r.source
