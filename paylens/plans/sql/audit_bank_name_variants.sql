-- Banks under several ids whose names differ only in case or outer spaces.
WITH b AS (
    SELECT bank_id, bank_name, lower(regexp_replace(bank_name, '^\s+|\s+$', '', 'g')) AS k
    FROM banks WHERE bank_id IS NOT NULL
),
g AS (
    SELECT k, count(*) AS members,
           COALESCE(min(bank_id) FILTER (WHERE NOT ends_with(upper(bank_id), '_DUP')), min(bank_id)) AS canonical
    FROM b GROUP BY k
)
SELECT b.bank_id, b.bank_name, g.canonical AS canonical_bank_id
FROM b JOIN g USING (k) WHERE g.members > 1 ORDER BY canonical_bank_id, bank_id
