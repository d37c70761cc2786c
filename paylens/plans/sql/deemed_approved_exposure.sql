-- Deemed-approved failures per payer bank and the money they hold.
WITH per_txn AS (
    SELECT DISTINCT payer_bank_name, transaction_id, amount FROM transaction_summary
    WHERE stage_status = 'FAILED' AND error_category = 'DEEMED_APPROVED' AND payer_bank_name IS NOT NULL
)
SELECT payer_bank_name, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS exposed_amount
FROM per_txn GROUP BY 1 ORDER BY exposed_amount DESC, payer_bank_name
