-- Failed rows by type and stage, shares of each type's failures.
WITH g AS (
    SELECT transaction_type, count(*) AS n,
           count(*) FILTER (WHERE stage_id = 'STG1') AS s1,
           count(*) FILTER (WHERE stage_id = 'STG2') AS s2,
           count(*) FILTER (WHERE stage_id = 'STG3') AS s3,
           count(*) FILTER (WHERE stage_id = 'STG4') AS s4,
           count(*) FILTER (WHERE stage_id = 'STG5') AS s5,
           count(*) FILTER (WHERE stage_id = 'STG6') AS s6,
           count(*) FILTER (WHERE stage_id = 'STG7') AS s7
    FROM transaction_summary
    WHERE stage_status = 'FAILED' AND transaction_type IS NOT NULL
      AND stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
    GROUP BY 1
)
SELECT transaction_type,
       CAST((20000 * s1 + n) // (2 * n) AS DOUBLE) / 100 AS stg1_pct,
       CAST((20000 * s2 + n) // (2 * n) AS DOUBLE) / 100 AS stg2_pct,
       CAST((20000 * s3 + n) // (2 * n) AS DOUBLE) / 100 AS stg3_pct,
       CAST((20000 * s4 + n) // (2 * n) AS DOUBLE) / 100 AS stg4_pct,
       CAST((20000 * s5 + n) // (2 * n) AS DOUBLE) / 100 AS stg5_pct,
       CAST((20000 * s6 + n) // (2 * n) AS DOUBLE) / 100 AS stg6_pct,
       CAST((20000 * s7 + n) // (2 * n) AS DOUBLE) / 100 AS stg7_pct
FROM g ORDER BY transaction_type
