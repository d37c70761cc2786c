-- The four leading failure reasons as shares of all failed rows.
WITH f AS (SELECT * FROM transaction_summary WHERE stage_status = 'FAILED'),
total AS (SELECT count(*) AS n FROM f),
c AS (
    SELECT error_description, error_category, CAST(count(*) AS BIGINT) AS failures
    FROM f WHERE error_description IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT *,
        row_number() OVER (ORDER BY failures DESC, error_description, error_category NULLS LAST) AS rank,
        row_number() OVER (PARTITION BY error_category ORDER BY failures DESC, error_description) AS category_rank,
        sum(failures) OVER (ORDER BY failures DESC, error_description, error_category NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM c
)
SELECT error_description, error_category, failures,
       CAST((20000 * failures + t.n) // (2 * t.n) AS DOUBLE) / 100 AS pct,
       CAST((20000 * running + t.n) // (2 * t.n) AS DOUBLE) / 100 AS cumulative_pct,
       CAST(rank AS INTEGER) AS rank, CAST(category_rank AS INTEGER) AS category_rank
FROM r, total t WHERE rank <= 4 ORDER BY rank
