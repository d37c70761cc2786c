-- Key values found on more than one row, and surplus rows, per raw table.
WITH t AS (SELECT transaction_id, count(*) AS n FROM transactions WHERE transaction_id IS NOT NULL GROUP BY 1),
e AS (SELECT transaction_id, stage_id, count(*) AS n FROM stage_events
      WHERE transaction_id IS NOT NULL AND stage_id IS NOT NULL GROUP BY 1, 2)
SELECT 'transactions' AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(COALESCE(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM t
UNION ALL
SELECT 'stage_events', CAST(count(*) FILTER (WHERE n > 1) AS BIGINT),
       CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM e
