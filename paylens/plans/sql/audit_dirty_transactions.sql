-- Raw records with a missing device, amount or payee, or a bad amount.
WITH t AS (
    SELECT device_id IS NULL AS md, amount IS NULL AS ma, payee_bank_id IS NULL AS mp,
           amount IS NOT NULL AND NOT (regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?')
                                       AND TRY_CAST(amount AS DECIMAL(12, 2)) IS NOT NULL) AS ba
    FROM transactions
)
SELECT CAST(count(*) FILTER (WHERE md OR ma OR mp OR ba) AS BIGINT) AS dirty_rows,
       CAST(count(*) FILTER (WHERE md) AS BIGINT) AS missing_device,
       CAST(count(*) FILTER (WHERE ma) AS BIGINT) AS missing_amount,
       CAST(count(*) FILTER (WHERE mp) AS BIGINT) AS missing_payee,
       CAST(count(*) FILTER (WHERE ba) AS BIGINT) AS bad_amount
FROM t
