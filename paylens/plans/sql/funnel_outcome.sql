-- Completed (last stage exactly STG7) against dropped, per transaction.
WITH pos AS (
    SELECT transaction_id,
           max(COALESCE(CASE WHEN stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
                             THEN CAST(substr(stage_id, 4, 1) AS INTEGER) END, 8)) AS last_pos
    FROM transaction_summary GROUP BY transaction_id
)
SELECT CASE WHEN last_pos = 7 THEN 'Completed (STG7)' ELSE 'Dropped Before STG7' END AS outcome,
       CAST(count(*) AS BIGINT) AS transactions
FROM pos GROUP BY 1 ORDER BY transactions DESC, outcome
