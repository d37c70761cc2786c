-- Bank rows without an id or with a _DUP id removed.
SELECT bank_id, bank_name, bank_tier FROM banks
WHERE bank_id IS NOT NULL AND NOT ends_with(upper(bank_id), '_DUP')
