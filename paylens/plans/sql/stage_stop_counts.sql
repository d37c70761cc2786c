-- Transactions by the last funnel stage reached, seven rows zero-filled.
WITH ordered AS (
    SELECT transaction_id,
           COALESCE(CASE WHEN stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7')
                         THEN CAST(substr(stage_id, 4, 1) AS INTEGER) END, 8) AS pos
    FROM transaction_summary
),
last AS (SELECT transaction_id, max(pos) AS pos FROM ordered GROUP BY transaction_id),
stages(stage_id, stage_label, pos) AS (VALUES
    ('STG1', 'Login', 1), ('STG2', 'Payee Validation', 2), ('STG3', 'PIN Authentication', 3),
    ('STG4', 'NPCI Routing', 4), ('STG5', 'Bank Processing', 5),
    ('STG6', 'Beneficiary Credit', 6), ('STG7', 'Completed', 7))
SELECT s.stage_id, s.stage_label, CAST(count(l.transaction_id) AS BIGINT) AS transactions
FROM stages s LEFT JOIN last l ON l.pos = s.pos
GROUP BY s.stage_id, s.stage_label, s.pos
ORDER BY s.pos
