-- Clean payments with the ids of merged banks replaced by their canonical ids.
WITH named AS (
    SELECT bank_id, regexp_replace(lower(bank_name), '^\s+|\s+$', '', 'g') AS name, upper(bank_id) LIKE '%\_DUP' ESCAPE '\' AS merged
    FROM banks WHERE bank_id IS NOT NULL
),
v AS (
    SELECT bank_id, COALESCE(min(bank_id) FILTER (WHERE NOT merged) OVER (PARTITION BY name), min(bank_id) OVER (PARTITION BY name)) AS canonical
    FROM named WHERE name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY name) > 1
),
ids AS (SELECT payer_bank_id AS id FROM clean_txn UNION SELECT payee_bank_id FROM clean_txn),
m AS (
    SELECT id, arg_min(canonical, (bank_id <> id, canonical)) AS canonical
    FROM ids JOIN v ON bank_id = id OR regexp_replace(bank_id, '_DUP$', '_dup', 'i') = regexp_replace(id, '_DUP$', '_dup', 'i')
    GROUP BY id
)
SELECT t.* REPLACE (COALESCE(a.canonical, t.payer_bank_id) AS payer_bank_id, COALESCE(b.canonical, t.payee_bank_id) AS payee_bank_id)
FROM clean_txn t LEFT JOIN m a ON a.id = t.payer_bank_id LEFT JOIN m b ON b.id = t.payee_bank_id
