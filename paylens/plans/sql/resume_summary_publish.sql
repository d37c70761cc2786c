-- Stored rows per published table after an uninterrupted cleaning run.
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM clean_txn
UNION ALL SELECT 'banks', CAST(count(*) AS BIGINT) FROM banks
    WHERE bank_id IS NOT NULL AND NOT ends_with(upper(bank_id), '_DUP')
UNION ALL SELECT 'stage_events', CAST(count(*) AS BIGINT) FROM stage_events
UNION ALL SELECT 'transaction_summary', CAST(count(*) AS BIGINT) FROM transaction_summary
