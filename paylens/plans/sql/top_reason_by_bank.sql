-- Each payer bank's most frequent failure reason and its share.
WITH f AS (SELECT * FROM transaction_summary WHERE stage_status = 'FAILED' AND payer_bank_name IS NOT NULL),
bank AS (SELECT payer_bank_name, count(*) AS bank_failures FROM f GROUP BY 1),
reason AS (
    SELECT payer_bank_name, error_description, count(*) AS n FROM f
    WHERE error_description IS NOT NULL GROUP BY 1, 2
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY payer_bank_name ORDER BY n DESC, error_description) AS rn FROM reason
)
SELECT b.payer_bank_name, r.error_description, CAST(COALESCE(r.n, 0) AS BIGINT) AS failures,
       CAST(b.bank_failures AS BIGINT) AS bank_failures,
       CAST((20000 * COALESCE(r.n, 0) + b.bank_failures) // (2 * b.bank_failures) AS DOUBLE) / 100 AS pct
FROM bank b LEFT JOIN best r ON r.payer_bank_name = b.payer_bank_name AND r.rn = 1
ORDER BY b.payer_bank_name
