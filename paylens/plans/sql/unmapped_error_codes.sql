-- Error codes on failed rows without a category, and whether they are listed.
SELECT t.error_code, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT t.transaction_id) AS BIGINT) AS transactions,
       t.error_code IN (SELECT error_code FROM error_codes WHERE error_code IS NOT NULL) AS in_catalogue
FROM transaction_summary t
WHERE t.stage_status = 'FAILED' AND t.error_category IS NULL
GROUP BY t.error_code ORDER BY failures DESC, t.error_code
