-- Failure rate of distinct transactions per stage and hour of day of the payment.
WITH per_txn AS (
    SELECT stage_id, CAST(hour(timestamp) AS INTEGER) AS payment_hour, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE timestamp IS NOT NULL AND stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7') GROUP BY ALL
),
g AS (SELECT stage_id, payment_hour, CAST(count(*) AS BIGINT) AS total, CAST(sum(f) AS BIGINT) AS failed
      FROM per_txn GROUP BY ALL)
SELECT stage_id, payment_hour, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY stage_id, payment_hour
