-- Failed payments by first failing stage, and whether the customer paid again within a day.
WITH p AS (
    SELECT transaction_id, any_value(customer_id) AS customer, any_value(timestamp) AS at, any_value(amount) AS amount,
           COALESCE(bool_or(stage_status = 'FAILED'), false) AS bad,
           min(stage_id) FILTER (WHERE stage_status = 'FAILED' AND regexp_full_match(stage_id, 'STG[1-7]')) AS stage
    FROM transaction_summary WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1
),
f AS (
    SELECT a.transaction_id, a.stage, a.amount, count(b.transaction_id) > 0 AS back,
           COALESCE(bool_or(NOT b.bad), false) AS paid
    FROM p a LEFT JOIN p b ON a.customer = b.customer AND b.at > a.at AND b.at <= a.at + INTERVAL 24 HOUR
    WHERE a.stage IS NOT NULL GROUP BY 1, 2, 3
),
c AS (
    SELECT 'STG' || n AS stage_id, count(stage) AS failed, count(*) FILTER (WHERE back) AS returned,
           count(*) FILTER (WHERE paid) AS recovered, COALESCE(sum(amount) FILTER (WHERE NOT paid), 0) AS lost
    FROM range(1, 8) s(n) LEFT JOIN f ON stage = 'STG' || n GROUP BY 1
)
SELECT stage_id, failed, returned, recovered,
       CASE WHEN failed > 0 THEN ((recovered * 20000 + failed) // (failed * 2)) / 100 END AS recovered_pct,
       lost AS lost_amount
FROM c ORDER BY stage_id
