-- Failure rate of distinct transactions per group.
WITH per_txn AS (
    SELECT os, network_type, transaction_id, max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE os IS NOT NULL AND network_type IS NOT NULL GROUP BY ALL
),
g AS (SELECT os, network_type, CAST(count(*) AS BIGINT) AS total, CAST(sum(f) AS BIGINT) AS failed FROM per_txn GROUP BY ALL)
SELECT os, network_type, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY os, network_type
