-- Failure rate of distinct payments by amount, overall and at STG5.
WITH bands(number, band, low, high) AS (VALUES
    (1, 'under 100', -1e12, 100), (2, '100 to 500', 100, 500), (3, '500 to 2000', 500, 2000),
    (4, '2000 to 10000', 2000, 10000), (5, '10000 to 50000', 10000, 50000), (6, '50000 and over', 50000, 1e12)
),
c AS (
    SELECT number, band, count(DISTINCT transaction_id) AS total,
           count(DISTINCT transaction_id) FILTER (WHERE stage_status = 'FAILED') AS failed,
           count(DISTINCT transaction_id) FILTER (WHERE stage_id = 'STG5') AS total5,
           count(DISTINCT transaction_id) FILTER (WHERE stage_id = 'STG5' AND stage_status = 'FAILED') AS failed5
    FROM bands LEFT JOIN transaction_summary ON amount >= low AND amount < high GROUP BY 1, 2
)
SELECT band, total, failed, CASE WHEN total > 0 THEN ((failed * 20000 + total) // (total * 2)) / 100 END AS failure_pct,
       total5 AS stg5_total, failed5 AS stg5_failed,
       CASE WHEN total5 > 0 THEN ((failed5 * 20000 + total5) // (total5 * 2)) / 100 END AS stg5_failure_pct
FROM c ORDER BY number
