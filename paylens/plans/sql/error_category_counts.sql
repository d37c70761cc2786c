-- Rows in each known error category and each one's share of the three.
WITH c AS (
    SELECT error_category, CAST(count(*) AS BIGINT) AS failures FROM transaction_summary
    WHERE error_category IN ('BUSINESS_DECLINE', 'TECHNICAL_DECLINE', 'DEEMED_APPROVED')
    GROUP BY error_category
)
SELECT error_category,
       CASE error_category WHEN 'BUSINESS_DECLINE' THEN 'Business Decline'
            WHEN 'TECHNICAL_DECLINE' THEN 'Technical Decline' ELSE 'Deemed Approved' END AS label,
       failures,
       CAST((20000 * failures + sum(failures) OVER ()) // (2 * sum(failures) OVER ()) AS DOUBLE) / 100 AS pct
FROM c ORDER BY failures DESC, error_category
