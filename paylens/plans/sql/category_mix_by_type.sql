-- Failed rows by type and category, shares of each type's categorised failures.
WITH g AS (
    SELECT transaction_type, count(*) AS n,
           count(*) FILTER (WHERE error_category = 'BUSINESS_DECLINE') AS b,
           count(*) FILTER (WHERE error_category = 'DEEMED_APPROVED') AS d,
           count(*) FILTER (WHERE error_category = 'TECHNICAL_DECLINE') AS t
    FROM transaction_summary
    WHERE stage_status = 'FAILED' AND transaction_type IS NOT NULL AND error_category IS NOT NULL
    GROUP BY 1
)
SELECT transaction_type,
       CAST((20000 * b + n) // (2 * n) AS DOUBLE) / 100 AS business_decline_pct,
       CAST((20000 * d + n) // (2 * n) AS DOUBLE) / 100 AS deemed_approved_pct,
       CAST((20000 * t + n) // (2 * n) AS DOUBLE) / 100 AS technical_decline_pct
FROM g ORDER BY transaction_type
