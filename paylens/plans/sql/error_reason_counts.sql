-- Rows per category and reason, leaving out rows without an error.
SELECT error_category, error_description, CAST(count(*) AS BIGINT) AS failures
FROM transaction_summary
WHERE error_code IS DISTINCT FROM 'No Error'
  AND error_category IS NOT NULL AND error_description IS NOT NULL
GROUP BY error_category, error_description
ORDER BY error_category, failures DESC, error_description
