-- Clean transactions whose reported status or stage disagrees with their events.
WITH e AS (
    SELECT transaction_id, stage_id, stage_status,
           COALESCE(CASE WHEN stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
                         THEN CAST(substr(stage_id, 4, 1) AS INTEGER) END, 8) AS pos
    FROM stage_events
),
agg AS (
    SELECT transaction_id, arg_max(stage_id, (pos, stage_id)) AS event_last_stage,
           CASE WHEN bool_or(stage_status = 'FAILED') THEN 'FAILED' ELSE 'SUCCESS' END AS event_status
    FROM e GROUP BY 1
)
SELECT t.transaction_id, t.final_status, t.final_stage_reached, a.event_status, a.event_last_stage
FROM clean_txn t JOIN agg a USING (transaction_id)
WHERE t.final_stage_reached IS DISTINCT FROM a.event_last_stage
   OR t.final_status IS DISTINCT FROM a.event_status
