-- Every raw record but the kept one per transaction, with its reason.
WITH r AS (
    SELECT t.*,
        CASE WHEN device_id IS NULL THEN 'missing_device'
             WHEN amount IS NULL THEN 'missing_amount'
             WHEN NOT regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?') THEN 'bad_amount'
             WHEN TRY_CAST(amount AS DECIMAL(12, 2)) IS NULL THEN 'amount_overflow' END AS pre
    FROM transactions t
),
ranked AS (
    SELECT r.*, ROW_NUMBER() OVER (
        PARTITION BY transaction_id
        ORDER BY pre IS NOT NULL,
                 CASE WHEN payee_bank_id IS NULL OR lower(payee_bank_id) = 'unknown' THEN 1 ELSE 0 END,
                 payee_bank_id NULLS LAST, timestamp NULLS LAST, customer_id NULLS LAST,
                 amount NULLS LAST, txn_type NULLS LAST, payer_bank_id NULLS LAST,
                 device_id NULLS LAST, final_status NULLS LAST,
                 final_stage_reached NULLS LAST, loaded_at NULLS LAST) AS rn
    FROM r
)
SELECT transaction_id, timestamp, customer_id, amount, txn_type, payer_bank_id, payee_bank_id, device_id,
       final_status, final_stage_reached, loaded_at, COALESCE(pre, 'duplicate') AS reject_reason
FROM ranked WHERE pre IS NOT NULL OR rn > 1
