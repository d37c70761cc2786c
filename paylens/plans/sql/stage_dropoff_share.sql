-- Stops as shares of all transactions and of drop-offs, with rank and running share.
WITH pos AS (
    SELECT transaction_id,
           max(COALESCE(CASE WHEN stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
                             THEN CAST(substr(stage_id, 4, 1) AS INTEGER) END, 8)) AS last_pos
    FROM transaction_summary GROUP BY transaction_id
),
stages(stage_id, p) AS (VALUES ('STG1',1),('STG2',2),('STG3',3),('STG4',4),('STG5',5),('STG6',6),('STG7',7)),
stops AS (
    SELECT s.stage_id, s.p, CAST(count(pos.transaction_id) AS BIGINT) AS stopped
    FROM stages s LEFT JOIN pos ON pos.last_pos = s.p GROUP BY s.stage_id, s.p
),
tot AS (SELECT sum(stopped) AS total, sum(stopped) FILTER (WHERE p < 7) AS drops FROM stops),
ranked AS (
    SELECT stage_id, p, stopped,
           CASE WHEN p < 7 THEN row_number() OVER (PARTITION BY p < 7 ORDER BY stopped DESC, stage_id) END AS drop_rank,
           CASE WHEN p < 7 THEN sum(stopped) OVER (PARTITION BY p < 7 ORDER BY stopped DESC, stage_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running
    FROM stops
)
SELECT r.stage_id, r.stopped,
       CASE WHEN t.total <> 0 THEN CAST((20000 * r.stopped + t.total) // (2 * t.total) AS DOUBLE) / 100 END AS pct_of_total,
       CASE WHEN r.p < 7 AND t.drops <> 0 THEN CAST((20000 * r.stopped + t.drops) // (2 * t.drops) AS DOUBLE) / 100 END AS pct_of_drops,
       CAST(r.drop_rank AS INTEGER) AS drop_rank,
       CASE WHEN r.p < 7 AND t.drops <> 0 THEN CAST((20000 * r.running + t.drops) // (2 * t.drops) AS DOUBLE) / 100 END AS cumulative_pct
FROM ranked r, tot t ORDER BY r.p
