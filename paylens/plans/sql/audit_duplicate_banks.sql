-- Bank rows whose id ends with _DUP in any case.
SELECT CAST(count(*) FILTER (WHERE ends_with(upper(bank_id), '_DUP')) AS BIGINT) AS duplicate_banks FROM banks
