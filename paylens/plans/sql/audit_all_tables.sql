-- Missing values per column and duplicate keys per raw table.
SELECT 'transactions' AS table_name, 'transaction_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "transaction_id" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'timestamp' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'customer_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "customer_id" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'amount' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "amount" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'txn_type' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "txn_type" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'payer_bank_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "payer_bank_id" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'payee_bank_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "payee_bank_id" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'device_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "device_id" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'final_status' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "final_status" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'final_stage_reached' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "final_stage_reached" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'loaded_at' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "loaded_at" IS NULL) AS BIGINT) AS violations FROM transactions
UNION ALL
SELECT 'transactions', 'transaction_id', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'stage_events' AS table_name, 'transaction_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "transaction_id" IS NULL) AS BIGINT) AS violations FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'stage_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "stage_id" IS NULL) AS BIGINT) AS violations FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'stage_status' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "stage_status" IS NULL) AS BIGINT) AS violations FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'error_code' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "error_code" IS NULL) AS BIGINT) AS violations FROM stage_events
UNION ALL
SELECT 'stage_events' AS table_name, 'loaded_at' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "loaded_at" IS NULL) AS BIGINT) AS violations FROM stage_events
UNION ALL
SELECT 'stage_events', 'transaction_id,stage_id', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (SELECT transaction_id, stage_id FROM stage_events WHERE transaction_id IS NOT NULL AND stage_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'banks' AS table_name, 'bank_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "bank_id" IS NULL) AS BIGINT) AS violations FROM banks
UNION ALL
SELECT 'banks' AS table_name, 'bank_name' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "bank_name" IS NULL) AS BIGINT) AS violations FROM banks
UNION ALL
SELECT 'banks' AS table_name, 'bank_tier' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "bank_tier" IS NULL) AS BIGINT) AS violations FROM banks
UNION ALL
SELECT 'banks', 'bank_id', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (SELECT bank_id FROM banks WHERE bank_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'devices' AS table_name, 'device_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "device_id" IS NULL) AS BIGINT) AS violations FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'os' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "os" IS NULL) AS BIGINT) AS violations FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'network_type' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "network_type" IS NULL) AS BIGINT) AS violations FROM devices
UNION ALL
SELECT 'devices', 'device_id', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (SELECT device_id FROM devices WHERE device_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'funnel_stages' AS table_name, 'stage_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "stage_id" IS NULL) AS BIGINT) AS violations FROM funnel_stages
UNION ALL
SELECT 'funnel_stages' AS table_name, 'stage_name' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "stage_name" IS NULL) AS BIGINT) AS violations FROM funnel_stages
UNION ALL
SELECT 'funnel_stages', 'stage_id', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (SELECT stage_id FROM funnel_stages WHERE stage_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'error_codes' AS table_name, 'error_code' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "error_code" IS NULL) AS BIGINT) AS violations FROM error_codes
UNION ALL
SELECT 'error_codes' AS table_name, 'error_description' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "error_description" IS NULL) AS BIGINT) AS violations FROM error_codes
UNION ALL
SELECT 'error_codes' AS table_name, 'error_category' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "error_category" IS NULL) AS BIGINT) AS violations FROM error_codes
UNION ALL
SELECT 'error_codes', 'error_code', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (SELECT error_code FROM error_codes WHERE error_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'daily_bank_summary' AS table_name, 'summary_date' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "summary_date" IS NULL) AS BIGINT) AS violations FROM daily_bank_summary
UNION ALL
SELECT 'daily_bank_summary' AS table_name, 'bank_id' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "bank_id" IS NULL) AS BIGINT) AS violations FROM daily_bank_summary
UNION ALL
SELECT 'daily_bank_summary' AS table_name, 'total_txns' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "total_txns" IS NULL) AS BIGINT) AS violations FROM daily_bank_summary
UNION ALL
SELECT 'daily_bank_summary' AS table_name, 'failed_txns' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "failed_txns" IS NULL) AS BIGINT) AS violations FROM daily_bank_summary
UNION ALL
SELECT 'daily_bank_summary' AS table_name, 'source_system' AS column_name, 'missing' AS check_name, CAST(count(*) FILTER (WHERE "source_system" IS NULL) AS BIGINT) AS violations FROM daily_bank_summary
UNION ALL
SELECT 'daily_bank_summary', 'summary_date,bank_id', 'duplicate_key', CAST(count(*) AS BIGINT) FROM (SELECT summary_date, bank_id FROM daily_bank_summary WHERE summary_date IS NOT NULL AND bank_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d
