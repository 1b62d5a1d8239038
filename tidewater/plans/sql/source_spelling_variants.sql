-- Every spelling of a source whose trimmed, lower-cased form has more than one spelling, with its distinct lines.
WITH per_source AS (
    SELECT source, count(*) AS lines FROM (SELECT DISTINCT line_id, source FROM line_feed) GROUP BY source
), keyed AS (
    SELECT lower(trim(source)) AS source_key, source, lines FROM per_source
)
SELECT source_key, source, lines FROM keyed
WHERE source_key IN (SELECT source_key FROM keyed GROUP BY source_key HAVING count(*) > 1)
