-- Distinct and failed transactions per payment hour and payer bank.
WITH per_txn AS (
    SELECT date_trunc('hour', timestamp) AS window_start, payer_bank_id, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
),
g AS (SELECT window_start, payer_bank_id, CAST(count(*) AS BIGINT) AS total, CAST(sum(f) AS BIGINT) AS failed
      FROM per_txn GROUP BY 1, 2)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, payer_bank_id, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY window_start, payer_bank_id
