-- The five payer banks with the highest failed-row rate at STG5.
WITH g AS (
    SELECT payer_bank_name, payer_bank_tier, CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE stage_status = 'FAILED') AS BIGINT) AS failed
    FROM transaction_summary WHERE stage_id = 'STG5' AND payer_bank_name IS NOT NULL GROUP BY 1, 2
)
SELECT payer_bank_name, payer_bank_tier, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY failed / total DESC, payer_bank_name, payer_bank_tier NULLS LAST LIMIT 5
