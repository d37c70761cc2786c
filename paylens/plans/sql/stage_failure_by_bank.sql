-- Failed rows over all rows per payer bank name at STG5.
WITH g AS (
    SELECT payer_bank_name, CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE stage_status = 'FAILED') AS BIGINT) AS failed
    FROM transaction_summary WHERE stage_id = 'STG5' AND payer_bank_name IS NOT NULL GROUP BY 1
)
SELECT payer_bank_name, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY failed / total, payer_bank_name
