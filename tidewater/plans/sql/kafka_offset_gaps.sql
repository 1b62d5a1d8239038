-- Missing offset ranges between consecutive distinct offsets of each topic partition.
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
n AS (SELECT topic, partition, "offset" AS a, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS b FROM d)
SELECT topic, partition, a + 1 AS gap_start, b - 1 AS gap_end, (b - a - 1)::BIGINT AS missing FROM n WHERE b > a + 1
