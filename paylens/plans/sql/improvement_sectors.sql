-- Failed rows rolled up into improvement sectors; all eight listed.
WITH f AS (
    SELECT CASE error_description
             WHEN 'Customer cancelled the payment' THEN 'User Experience and Transaction Flow'
             WHEN 'Incorrect PIN entered' THEN 'PIN Authentication Experience'
             WHEN 'Remitter bank host timed out' THEN 'Bank Infrastructure Reliability'
             WHEN 'App stopped responding; session expired' THEN 'App Stability and Session Management'
             WHEN 'Remitter bank identifier in wrong format' THEN 'Bank Data Validation'
             WHEN 'Network connection lost' THEN 'Network Reliability'
             ELSE CASE WHEN error_category = 'DEEMED_APPROVED' THEN 'Reversal and Confirmation Handling'
                       WHEN error_category IS NULL THEN 'Error Mapping and Data Quality' END
           END AS sector
    FROM transaction_summary WHERE stage_status = 'FAILED'
),
sectors(sector) AS (VALUES ('User Experience and Transaction Flow'), ('PIN Authentication Experience'),
    ('Bank Infrastructure Reliability'), ('App Stability and Session Management'), ('Bank Data Validation'),
    ('Network Reliability'), ('Reversal and Confirmation Handling'), ('Error Mapping and Data Quality')),
total AS (SELECT count(*) AS n FROM f)
SELECT s.sector, CAST(count(f.sector) AS BIGINT) AS failures,
       CASE WHEN max(t.n) <> 0 THEN CAST((20000 * count(f.sector) + max(t.n)) // (2 * max(t.n)) AS DOUBLE) / 100 END AS pct
FROM sectors s CROSS JOIN total t LEFT JOIN f ON f.sector = s.sector GROUP BY s.sector
