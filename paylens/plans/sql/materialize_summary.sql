-- Rows stored for the summary.
SELECT CAST(count(*) AS BIGINT) AS rows_written FROM transaction_summary
