-- Per stage and payer tier: transactions reaching the stage and failing there.
WITH stages(stage_id) AS (VALUES ('STG1'),('STG2'),('STG3'),('STG4'),('STG5'),('STG6'),('STG7')),
tiers AS (SELECT DISTINCT payer_bank_tier FROM transaction_summary WHERE payer_bank_tier IS NOT NULL),
per AS (
    SELECT payer_bank_tier, stage_id, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE payer_bank_tier IS NOT NULL GROUP BY 1, 2, 3
),
g AS (SELECT payer_bank_tier, stage_id, count(*) AS reached, sum(f) AS failed FROM per GROUP BY 1, 2)
SELECT s.stage_id, t.payer_bank_tier, CAST(COALESCE(g.reached, 0) AS BIGINT) AS reached,
       CAST(COALESCE(g.failed, 0) AS BIGINT) AS failed,
       CASE WHEN COALESCE(g.reached, 0) <> 0
            THEN CAST((20000 * g.failed + g.reached) // (2 * g.reached) AS DOUBLE) / 100 END AS failure_pct
FROM stages s CROSS JOIN tiers t
LEFT JOIN g ON g.stage_id = s.stage_id AND g.payer_bank_tier = t.payer_bank_tier
ORDER BY s.stage_id, t.payer_bank_tier
