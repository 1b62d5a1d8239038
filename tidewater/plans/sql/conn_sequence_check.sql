-- Per connection: line-number holes, replays and out-of-order arrivals.
WITH raw AS (SELECT conn_id, count(*) AS rows, min(source) AS source FROM line_feed GROUP BY conn_id),
d AS (SELECT DISTINCT line_id, conn_id, seq, arrived_at FROM line_feed),
o AS (
    SELECT a.line_id, a.conn_id,
           EXISTS (SELECT 1 FROM d b WHERE b.conn_id = a.conn_id AND b.seq < a.seq AND b.arrived_at > a.arrived_at) AS ooo
    FROM d a
)
SELECT r.conn_id, r.source, r.rows, count(DISTINCT d.seq) AS lines, min(d.seq) AS min_seq, max(d.seq) AS max_seq,
       (max(d.seq) - min(d.seq) + 1 - count(DISTINCT d.seq))::BIGINT AS missing,
       (r.rows - count(DISTINCT d.seq))::BIGINT AS replayed,
       (SELECT count(*) FROM o WHERE o.conn_id = r.conn_id AND o.ooo) AS out_of_order,
       min(d.arrived_at) AS first_at, max(d.arrived_at) AS last_at
FROM raw r JOIN d ON d.conn_id = r.conn_id
GROUP BY r.conn_id, r.source, r.rows
