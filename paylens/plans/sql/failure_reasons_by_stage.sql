-- Failure reasons within each stage, as shares of the stage's failed rows.
WITH c AS (
    SELECT stage_id, COALESCE(error_description, 'Unknown') AS error_description, CAST(count(*) AS BIGINT) AS failures
    FROM transaction_summary
    WHERE stage_status = 'FAILED' AND stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
    GROUP BY 1, 2
)
SELECT stage_id, error_description, failures,
       CAST((20000 * failures + sum(failures) OVER (PARTITION BY stage_id))
            // (2 * sum(failures) OVER (PARTITION BY stage_id)) AS DOUBLE) / 100 AS pct
FROM c ORDER BY stage_id, failures DESC, error_description
