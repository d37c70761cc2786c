-- Segment failure rates against their baselines: ratio and percentage-point gap.
WITH per_txn AS (
    SELECT 'payer_bank_tier_stg5' AS dimension, payer_bank_tier AS segment, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE stage_id = 'STG5' AND payer_bank_tier IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'os', os, transaction_id, max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END)
    FROM transaction_summary WHERE os IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'transaction_type', transaction_type, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END)
    FROM transaction_summary WHERE transaction_type IS NOT NULL GROUP BY 1, 2, 3
),
g AS (SELECT dimension, segment, count(*) AS n, sum(f) AS x FROM per_txn GROUP BY 1, 2),
base(dimension, segment) AS (VALUES ('payer_bank_tier_stg5', 'Tier-1'), ('os', 'Android'), ('transaction_type', 'P2P')),
b AS (SELECT g.dimension, g.n AS n0, g.x AS x0 FROM g JOIN base USING (dimension, segment))
SELECT g.dimension, g.segment,
       CAST((20000 * g.x + g.n) // (2 * g.n) AS DOUBLE) / 100 AS failure_pct,
       CASE WHEN b.n0 > 0 THEN CAST((20000 * b.x0 + b.n0) // (2 * b.n0) AS DOUBLE) / 100 END AS baseline_pct,
       CASE WHEN b.x0 > 0 THEN CAST((200 * CAST(g.x AS HUGEINT) * b.n0 + g.n * b.x0)
                                     // (2 * CAST(g.n AS HUGEINT) * b.x0) AS DOUBLE) / 100 END AS rate_ratio,
       CASE WHEN b.x0 > 0 THEN sign(CAST(g.x AS HUGEINT) * b.n0 - CAST(b.x0 AS HUGEINT) * g.n)
            * CAST((20000 * abs(CAST(g.x AS HUGEINT) * b.n0 - CAST(b.x0 AS HUGEINT) * g.n) + g.n * b.n0)
                   // (2 * CAST(g.n AS HUGEINT) * b.n0) AS DOUBLE) / 100 END AS gap_pp
FROM g LEFT JOIN b USING (dimension) ORDER BY g.dimension, g.segment
