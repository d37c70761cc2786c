-- One row per transaction with each column's last non-null value in stage order.
WITH o AS (
    SELECT *, COALESCE(CASE WHEN stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
                            THEN CAST(substr(stage_id, 4, 1) AS INTEGER) END, 8) AS pos
    FROM transaction_summary
),
l AS (
SELECT transaction_id,
    arg_max(customer_id, (pos, stage_id, customer_id)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
    arg_max(timestamp, (pos, stage_id, timestamp)) FILTER (WHERE timestamp IS NOT NULL) AS timestamp,
    arg_max(amount, (pos, stage_id, amount)) FILTER (WHERE amount IS NOT NULL) AS amount,
    arg_max(transaction_type, (pos, stage_id, transaction_type)) FILTER (WHERE transaction_type IS NOT NULL) AS transaction_type,
    arg_max(payer_bank_id, (pos, stage_id, payer_bank_id)) FILTER (WHERE payer_bank_id IS NOT NULL) AS payer_bank_id,
    arg_max(payee_bank_id, (pos, stage_id, payee_bank_id)) FILTER (WHERE payee_bank_id IS NOT NULL) AS payee_bank_id,
    arg_max(device_id, (pos, stage_id, device_id)) FILTER (WHERE device_id IS NOT NULL) AS device_id,
    arg_max(final_stage_reached, (pos, stage_id, final_stage_reached)) FILTER (WHERE final_stage_reached IS NOT NULL) AS final_stage_reached,
    arg_max(os, (pos, stage_id, os)) FILTER (WHERE os IS NOT NULL) AS os,
    arg_max(network_type, (pos, stage_id, network_type)) FILTER (WHERE network_type IS NOT NULL) AS network_type,
    arg_max(stage_id, (pos, stage_id, stage_id)) FILTER (WHERE stage_id IS NOT NULL) AS stage_id,
    arg_max(stage_name, (pos, stage_id, stage_name)) FILTER (WHERE stage_name IS NOT NULL) AS stage_name,
    arg_max(stage_status, (pos, stage_id, stage_status)) FILTER (WHERE stage_status IS NOT NULL) AS stage_status,
    arg_max(error_code, (pos, stage_id, error_code)) FILTER (WHERE error_code IS NOT NULL) AS error_code,
    arg_max(error_description, (pos, stage_id, error_description)) FILTER (WHERE error_description IS NOT NULL) AS error_description,
    arg_max(error_category, (pos, stage_id, error_category)) FILTER (WHERE error_category IS NOT NULL) AS error_category,
    arg_max(payer_bank_name, (pos, stage_id, payer_bank_name)) FILTER (WHERE payer_bank_name IS NOT NULL) AS payer_bank_name,
    arg_max(payer_bank_tier, (pos, stage_id, payer_bank_tier)) FILTER (WHERE payer_bank_tier IS NOT NULL) AS payer_bank_tier,
    arg_max(payee_bank_name, (pos, stage_id, payee_bank_name)) FILTER (WHERE payee_bank_name IS NOT NULL) AS payee_bank_name,
    arg_max(payee_bank_tier, (pos, stage_id, payee_bank_tier)) FILTER (WHERE payee_bank_tier IS NOT NULL) AS payee_bank_tier
FROM o GROUP BY transaction_id
)
SELECT *, CAST(CASE WHEN stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
                    THEN substr(stage_id, 4, 1) END AS INTEGER) AS stage_num
FROM l
