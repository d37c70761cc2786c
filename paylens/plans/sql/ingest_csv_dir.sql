-- One row per landed file with the rows loaded.
SELECT 'banks' AS table_name, CAST(count(*) AS BIGINT) AS rows, 'ok' AS status FROM banks
UNION ALL SELECT 'daily_bank_summary', CAST(count(*) AS BIGINT), 'ok' FROM daily_bank_summary
UNION ALL SELECT 'devices', CAST(count(*) AS BIGINT), 'ok' FROM devices
UNION ALL SELECT 'error_codes', CAST(count(*) AS BIGINT), 'ok' FROM error_codes
UNION ALL SELECT 'funnel_stages', CAST(count(*) AS BIGINT), 'ok' FROM funnel_stages
UNION ALL SELECT 'stage_events', CAST(count(*) AS BIGINT), 'ok' FROM stage_events
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT), 'ok' FROM transactions
