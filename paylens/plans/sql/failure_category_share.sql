-- Failed rows by category with an Unknown bucket, shares and running share.
WITH c AS (
    SELECT COALESCE(error_category, 'Unknown') AS error_category, CAST(count(*) AS BIGINT) AS failures
    FROM transaction_summary WHERE stage_status = 'FAILED' GROUP BY 1
),
w AS (SELECT *, sum(failures) OVER () AS total,
             sum(failures) OVER (ORDER BY failures DESC, error_category
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM c)
SELECT error_category, failures,
       CAST((20000 * failures + total) // (2 * total) AS DOUBLE) / 100 AS pct,
       CAST((20000 * running + total) // (2 * total) AS DOUBLE) / 100 AS cumulative_pct
FROM w ORDER BY failures DESC, error_category
