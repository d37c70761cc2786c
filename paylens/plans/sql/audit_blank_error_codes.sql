-- Stage events whose error code is NULL or empty.
SELECT CAST(count(*) FILTER (WHERE error_code IS NULL OR error_code = '') AS BIGINT) AS blank_error_codes
FROM stage_events
