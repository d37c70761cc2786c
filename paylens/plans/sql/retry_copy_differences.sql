-- Per raw record field, retried ids (more than one record) whose copies
-- hold more than one distinct value, NULL counting as a value of its own.
WITH per_id AS (
    SELECT transaction_id,
           count(DISTINCT "timestamp") + max(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) > 1 AS "timestamp",
           count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 AS customer_id,
           count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 AS amount,
           count(DISTINCT txn_type) + max(CASE WHEN txn_type IS NULL THEN 1 ELSE 0 END) > 1 AS txn_type,
           count(DISTINCT payer_bank_id) + max(CASE WHEN payer_bank_id IS NULL THEN 1 ELSE 0 END) > 1 AS payer_bank_id,
           count(DISTINCT payee_bank_id) + max(CASE WHEN payee_bank_id IS NULL THEN 1 ELSE 0 END) > 1 AS payee_bank_id,
           count(DISTINCT device_id) + max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END) > 1 AS device_id,
           count(DISTINCT final_status) + max(CASE WHEN final_status IS NULL THEN 1 ELSE 0 END) > 1 AS final_status,
           count(DISTINCT final_stage_reached) + max(CASE WHEN final_stage_reached IS NULL THEN 1 ELSE 0 END) > 1 AS final_stage_reached
    FROM transactions
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
    HAVING count(*) > 1
),
long AS (
    UNPIVOT per_id ON COLUMNS(* EXCLUDE (transaction_id)) INTO NAME field VALUE differs
),
fields(pos, field) AS (
    VALUES (1, 'timestamp'), (2, 'customer_id'), (3, 'amount'), (4, 'txn_type'), (5, 'payer_bank_id'),
           (6, 'payee_bank_id'), (7, 'device_id'), (8, 'final_status'), (9, 'final_stage_reached')
),
g AS (
    SELECT f.pos, f.field,
           (SELECT count(*) FROM per_id) AS retried_ids,
           count(l.field) FILTER (WHERE l.differs) AS differing_ids
    FROM fields f LEFT JOIN long l ON l.field = f.field
    GROUP BY f.pos, f.field
)
SELECT field, CAST(retried_ids AS BIGINT) AS retried_ids, CAST(differing_ids AS BIGINT) AS differing_ids,
       CASE WHEN retried_ids > 0
            THEN CAST((20000 * differing_ids + retried_ids) // (2 * retried_ids) AS DOUBLE) / 100 END
           AS differing_pct
FROM g
ORDER BY pos
