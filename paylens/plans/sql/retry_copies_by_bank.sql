-- Raw records, ids, retried ids and surplus records per payer bank.
WITH per_id AS (
    SELECT payer_bank_id, transaction_id, count(*) AS n FROM transactions
    WHERE payer_bank_id IS NOT NULL GROUP BY 1, 2
),
g AS (
    SELECT payer_bank_id, CAST(sum(n) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS transactions,
           CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS retried
    FROM per_id GROUP BY 1
)
SELECT payer_bank_id, records, transactions, retried, records - transactions AS surplus_records,
       CAST((20000 * retried + transactions) // (2 * transactions) AS DOUBLE) / 100 AS retry_pct
FROM g ORDER BY retried DESC, payer_bank_id
