-- Payments that reached, failed and stopped at each stage by day and segment.
WITH p AS (
    SELECT *, CAST(timestamp AS DATE) AS payment_date,
           max(CASE WHEN regexp_full_match(stage_id, 'STG[1-7]') THEN stage_id ELSE 'STG8' END)
               OVER (PARTITION BY transaction_id) AS last
    FROM transaction_summary
),
s AS (
    SELECT DISTINCT ON (transaction_id, stage_id) *,
           COALESCE(bool_or(stage_status = 'FAILED') OVER (PARTITION BY transaction_id, stage_id), false) AS bad
    FROM p WHERE regexp_full_match(stage_id, 'STG[1-7]')
)
SELECT payment_date, stage_id, payer_bank_tier, os, network_type, transaction_type, count(*) AS reached,
       count(*) FILTER (WHERE bad) AS failed, count(*) FILTER (WHERE last = stage_id) AS stopped,
       COALESCE(sum(amount) FILTER (WHERE bad), 0) AS failed_amount
FROM s GROUP BY ALL
