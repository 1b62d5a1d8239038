-- Rows per sensor id, exporter rows (constant ts and reading), NULL readings and distinct (ts, reading) pairs.
WITH per_value AS (
    SELECT id, ts, reading, count(*) AS n FROM sensor GROUP BY ALL
)
SELECT
    id,
    CAST(sum(n) AS BIGINT) AS rows,
    CAST(coalesce(sum(n) FILTER (WHERE ts = 1607527992000 AND reading = 70), 0) AS BIGINT) AS exporter_rows,
    CAST(sum(n) - coalesce(sum(n) FILTER (WHERE ts = 1607527992000 AND reading = 70), 0) AS BIGINT) AS other_rows,
    CAST(coalesce(sum(n) FILTER (WHERE reading IS NULL), 0) AS BIGINT) AS null_readings,
    CAST(count(*) AS BIGINT) AS distinct_rows
FROM per_value
GROUP BY id
