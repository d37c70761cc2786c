-- Transactions reaching each stage, conversion from the previous and the first.
WITH stages(stage_id, p) AS (VALUES ('STG1',1),('STG2',2),('STG3',3),('STG4',4),('STG5',5),('STG6',6),('STG7',7)),
reach AS (
    SELECT s.stage_id, s.p, CAST(count(DISTINCT t.transaction_id) AS BIGINT) AS reached
    FROM stages s LEFT JOIN transaction_summary t ON t.stage_id = s.stage_id
    GROUP BY s.stage_id, s.p
),
w AS (SELECT *, lag(reached) OVER (ORDER BY p) AS prev,
             first_value(reached) OVER (ORDER BY p) AS first FROM reach)
SELECT stage_id, reached,
       CASE WHEN prev <> 0 THEN CAST((20000 * reached + prev) // (2 * prev) AS DOUBLE) / 100 END AS step_pct,
       CASE WHEN first <> 0 THEN CAST((20000 * reached + first) // (2 * first) AS DOUBLE) / 100 END AS overall_pct
FROM w ORDER BY p
