-- Missing or empty error codes become 'No Error'.
SELECT transaction_id, stage_id, stage_status,
       CASE WHEN error_code IS NULL OR error_code = '' THEN 'No Error' ELSE error_code END AS error_code,
       loaded_at
FROM stage_events
