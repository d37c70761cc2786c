-- Failed rows over all rows per payee bank name at STG6 (beneficiary credit).
WITH g AS (
    SELECT payee_bank_name, CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE stage_status = 'FAILED') AS BIGINT) AS failed
    FROM transaction_summary WHERE stage_id = 'STG6' AND payee_bank_name IS NOT NULL GROUP BY 1
)
SELECT payee_bank_name, total, failed,
       CAST((20000 * failed + total) // (2 * total) AS DOUBLE) / 100 AS failure_pct
FROM g ORDER BY failed / total, payee_bank_name
