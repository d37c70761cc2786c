-- Violations of the summary's declared key and text lengths, one row per check.
WITH k AS (SELECT transaction_id, stage_id, count(*) AS n FROM transaction_summary
           WHERE transaction_id IS NOT NULL AND stage_id IS NOT NULL GROUP BY 1, 2),
limits(column_name, max_len) AS (VALUES
    ('transaction_id', 30), ('customer_id', 30), ('transaction_type', 20), ('payer_bank_id', 30),
    ('payee_bank_id', 30), ('device_id', 30), ('final_stage_reached', 10), ('os', 50),
    ('network_type', 30), ('stage_id', 10), ('stage_name', 100), ('stage_status', 20),
    ('error_code', 10), ('error_description', 255), ('error_category', 50), ('payer_bank_name', 100),
    ('payer_bank_tier', 20), ('payee_bank_name', 100), ('payee_bank_tier', 20)),
long AS (
    SELECT l.column_name, count(*) FILTER (WHERE length(v.value) > l.max_len) AS n
    FROM limits l LEFT JOIN (
        UNPIVOT (SELECT transaction_id, customer_id, transaction_type, payer_bank_id, payee_bank_id, device_id,
                        final_stage_reached, os, network_type, stage_id, stage_name, stage_status, error_code,
                        error_description, error_category, payer_bank_name, payer_bank_tier, payee_bank_name,
                        payee_bank_tier FROM transaction_summary)
        ON COLUMNS(*) INTO NAME column_name VALUE value
    ) v USING (column_name)
    GROUP BY l.column_name
)
SELECT 'key_null' AS check_name, 'transaction_id' AS column_name,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS violations FROM transaction_summary
UNION ALL SELECT 'key_null', 'stage_id', CAST(count(*) FILTER (WHERE stage_id IS NULL) AS BIGINT) FROM transaction_summary
UNION ALL SELECT 'key_duplicate', 'transaction_id,stage_id', CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) FROM k
UNION ALL SELECT 'too_long', column_name, CAST(n AS BIGINT) FROM long
