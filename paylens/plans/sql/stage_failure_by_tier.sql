-- Failure rate of distinct transactions per group.
WITH per_txn AS (
    SELECT payer_bank_tier, transaction_id, max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE payer_bank_tier IS NOT NULL AND stage_id = 'STG5' GROUP BY ALL
),
g AS (SELECT payer_bank_tier, CAST(count(*) AS BIGINT) AS total, CAST(sum(f) AS BIGINT) AS failed FROM per_txn GROUP BY ALL)
SELECT payer_bank_tier, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY payer_bank_tier
