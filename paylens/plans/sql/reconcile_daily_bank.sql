-- Computed daily counts per payer bank against the operations report.
WITH per_txn AS (
    SELECT CAST(timestamp AS DATE) AS summary_date, payer_bank_id AS bank_id, transaction_id,
           max(CASE WHEN stage_status = 'FAILED' THEN 1 ELSE 0 END) AS f
    FROM transaction_summary WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
),
c AS (SELECT summary_date, bank_id, CAST(count(*) AS BIGINT) AS computed_total,
             CAST(sum(f) AS BIGINT) AS computed_failed FROM per_txn GROUP BY 1, 2),
r AS (SELECT summary_date, bank_id, CAST(sum(total_txns) AS BIGINT) AS reported_total,
             CAST(sum(failed_txns) AS BIGINT) AS reported_failed
      FROM daily_bank_summary GROUP BY 1, 2),
j AS (
    SELECT COALESCE(c.summary_date, r.summary_date) AS summary_date, COALESCE(c.bank_id, r.bank_id) AS bank_id,
           c.computed_total, c.computed_failed, r.reported_total, r.reported_failed,
           c.summary_date IS NOT NULL AS has_c, r.summary_date IS NOT NULL AS has_r
    FROM c FULL OUTER JOIN r ON c.summary_date = r.summary_date AND c.bank_id = r.bank_id
)
SELECT summary_date, bank_id, computed_total, computed_failed, reported_total, reported_failed,
       computed_total - reported_total AS delta_total, computed_failed - reported_failed AS delta_failed,
       CASE WHEN NOT has_r THEN 'only_computed'
            WHEN NOT has_c THEN 'only_reported'
            WHEN computed_total = reported_total AND computed_failed = reported_failed THEN 'match'
            WHEN 100 * abs(computed_total - reported_total) <= reported_total
             AND 100 * abs(computed_failed - reported_failed) <= reported_total THEN 'within_tolerance'
            ELSE 'mismatch' END AS status
FROM j ORDER BY summary_date, bank_id
