-- Failure rate of distinct transactions per group.
WITH per_txn AS (
    SELECT CAST(timestamp AS DATE) AS payment_date, transaction_id, max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE timestamp IS NOT NULL GROUP BY ALL
),
g AS (SELECT payment_date, CAST(count(*) AS BIGINT) AS total, CAST(sum(f) AS BIGINT) AS failed FROM per_txn GROUP BY ALL)
SELECT payment_date, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY payment_date
