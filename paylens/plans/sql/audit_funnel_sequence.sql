-- Transactions whose stage rows break the funnel's shape, one row per issue.
WITH per_stage AS (
    SELECT transaction_id, stage_id, count(*) AS n, count(*) FILTER (WHERE stage_status = 'FAILED') AS nf,
           CASE WHEN stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
                THEN CAST(substr(stage_id, 4, 1) AS INTEGER) END AS num
    FROM transaction_summary GROUP BY 1, 2
),
t AS (
    SELECT transaction_id, max(num) AS max_num, count(num) AS known, min(num) FILTER (WHERE nf > 0) AS first_failed,
           sum(nf) AS failed_rows, count(*) FILTER (WHERE num IS NULL) AS unmapped, max(n) AS max_rows
    FROM per_stage GROUP BY 1
)
SELECT transaction_id, 'gap' AS issue FROM t WHERE known < max_num
UNION ALL SELECT transaction_id, 'after_failure' FROM t WHERE max_num > first_failed
UNION ALL SELECT transaction_id, 'multiple_failures' FROM t WHERE failed_rows > 1
UNION ALL SELECT transaction_id, 'unmapped_stage' FROM t WHERE unmapped > 0
UNION ALL SELECT transaction_id, 'repeated_stage' FROM t WHERE max_rows > 1
