-- Audit counts, rewrites and stored rows of the cleaning job.
WITH dirty AS (
    SELECT count(*) FILTER (WHERE device_id IS NULL OR amount IS NULL OR payee_bank_id IS NULL
        OR NOT (regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?')
                AND TRY_CAST(amount AS DECIMAL(12, 2)) IS NOT NULL)) AS n FROM transactions
),
dup AS (SELECT count(*) AS n FROM (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL
                                   GROUP BY 1 HAVING count(*) > 1) d),
a AS (
    SELECT 'transactions' AS table_name, (SELECT n FROM dirty) + (SELECT n FROM dup) AS audit_count,
           (SELECT count(*) FROM clean_txn) AS cleaned, (SELECT count(*) FROM transactions) AS raw
    UNION ALL
    SELECT 'banks', count(*) FILTER (WHERE ends_with(upper(bank_id), '_DUP')),
           count(*) FILTER (WHERE bank_id IS NOT NULL AND NOT ends_with(upper(bank_id), '_DUP')), count(*)
    FROM banks
    UNION ALL
    SELECT 'stage_events', count(*) FILTER (WHERE error_code IS NULL OR error_code = ''), count(*), count(*)
    FROM stage_events
)
SELECT table_name, CAST(audit_count AS BIGINT) AS audit_count, audit_count > 0 AS rewritten,
       CAST(CASE WHEN audit_count > 0 THEN cleaned ELSE raw END AS BIGINT) AS rows_after
FROM a
UNION ALL
SELECT 'transaction_summary', CAST(count(*) AS BIGINT), true, CAST(count(*) AS BIGINT) FROM transaction_summary
