-- Event rows whose transaction id matches no raw transaction.
SELECT e.transaction_id, e.stage_id, e.stage_status, e.error_code, e.loaded_at
FROM stage_events e
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = e.transaction_id)
