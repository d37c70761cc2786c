-- Response time and timeouts of every payer bank by day, with timeouts of the last seven days.
WITH answers AS (
    SELECT transaction_id, min(happened_at) FILTER (WHERE stage_id = 'STG4') AS asked,
           min(happened_at) FILTER (WHERE stage_id = 'STG5') AS answered
    FROM stage_times GROUP BY 1
),
p AS (
    SELECT payer_bank_name, CAST(timestamp AS DATE) AS payment_date, transaction_id,
           COALESCE(bool_or(stage_status = 'FAILED' AND error_description = 'Remitter bank host timed out'), false) AS timeout
    FROM transaction_summary
    WHERE stage_id = 'STG5' AND payer_bank_name IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2, 3
),
d AS (
    SELECT payer_bank_name, payment_date, count(*) AS payments, count(*) FILTER (WHERE timeout) AS timeouts,
           list((epoch_us(answered) - epoch_us(asked)) // 1000 ORDER BY answered - asked) FILTER (WHERE answered >= asked) AS ms
    FROM p LEFT JOIN answers USING (transaction_id) GROUP BY 1, 2
),
w AS (
    SELECT a.payer_bank_name, a.payment_date, CAST(sum(b.timeouts) AS BIGINT) AS timeouts_7d
    FROM d a JOIN d b ON a.payer_bank_name = b.payer_bank_name AND b.payment_date BETWEEN a.payment_date - 6 AND a.payment_date
    GROUP BY 1, 2
)
SELECT payer_bank_name, payment_date, payments, ms[(len(ms) * 95 + 99) // 100] AS p95_ms, timeouts, timeouts_7d,
       timeouts > 0 AND timeouts_7d > 1 AS alert
FROM d JOIN w USING (payer_bank_name, payment_date)
