-- Failed events without an error code are marked UNKNOWN.
SELECT transaction_id, stage_id, stage_status,
       CASE WHEN stage_status = 'FAILED' AND (error_code IS NULL OR error_code = '') THEN 'UNKNOWN'
            ELSE error_code END AS error_code,
       loaded_at
FROM stage_events
