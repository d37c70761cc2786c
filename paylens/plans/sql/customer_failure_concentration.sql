-- The ten customers and the ten devices with the most failed transactions,
-- with shares of the failed transactions of their entity type.
WITH per_txn AS (
    SELECT 'customer' AS entity_type, customer_id AS entity_id, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE customer_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'device' AS entity_type, device_id AS entity_id, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE device_id IS NOT NULL GROUP BY ALL
),
g AS (
    SELECT entity_type, entity_id, count(*) AS transactions, sum(f) AS failed
    FROM per_txn GROUP BY ALL
),
tot AS (SELECT entity_type, sum(failed) AS all_failed FROM g GROUP BY ALL),
ranked AS (
    SELECT g.*, row_number() OVER (PARTITION BY entity_type ORDER BY failed DESC, entity_id) AS rk
    FROM g WHERE failed > 0
),
top AS (
    SELECT r.*, t.all_failed,
           sum(failed) OVER (PARTITION BY r.entity_type ORDER BY rk) AS running
    FROM ranked r JOIN tot t USING (entity_type)
    WHERE rk <= 10
)
SELECT entity_type, CAST(rk AS INTEGER) AS rank, entity_id,
       CAST(transactions AS BIGINT) AS transactions, CAST(failed AS BIGINT) AS failed,
       CAST((20000 * failed + transactions) // (2 * transactions) AS DOUBLE) / 100 AS failure_pct,
       CAST((20000 * failed + all_failed) // (2 * all_failed) AS DOUBLE) / 100 AS failure_share_pct,
       CAST((20000 * running + all_failed) // (2 * all_failed) AS DOUBLE) / 100 AS cumulative_share_pct
FROM top
ORDER BY entity_type, rank
