-- Share of each OS's transactions that failed with each error category.
WITH per AS (
    SELECT os, transaction_id,
        max(CASE WHEN stage_status = 'FAILED' AND error_category = 'BUSINESS_DECLINE' THEN 1 ELSE 0 END) AS b,
        max(CASE WHEN stage_status = 'FAILED' AND error_category = 'TECHNICAL_DECLINE' THEN 1 ELSE 0 END) AS t,
        max(CASE WHEN stage_status = 'FAILED' AND error_category = 'DEEMED_APPROVED' THEN 1 ELSE 0 END) AS d
    FROM transaction_summary WHERE os IS NOT NULL GROUP BY 1, 2
),
g AS (SELECT os, count(*) AS n, sum(b) AS b, sum(t) AS t, sum(d) AS d FROM per GROUP BY 1)
SELECT os,
       CAST((20000 * b + n) // (2 * n) AS DOUBLE) / 100 AS business_decline_pct,
       CAST((20000 * t + n) // (2 * n) AS DOUBLE) / 100 AS technical_decline_pct,
       CAST((20000 * d + n) // (2 * n) AS DOUBLE) / 100 AS deemed_approved_pct
FROM g ORDER BY os
