-- How late stage events land after their payment, per stage.
WITH l AS (
    SELECT e.stage_id,
           (epoch_us(e.loaded_at) - epoch_us(t.timestamp)) / 1000000.0 AS lag
    FROM stage_events e JOIN clean_txn t ON e.transaction_id = t.transaction_id
    WHERE e.stage_id IN ('STG1','STG2','STG3','STG4','STG5','STG6','STG7') AND t.timestamp IS NOT NULL
)
SELECT stage_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lag <= 60) AS BIGINT) AS within_1m,
       CAST(count(*) FILTER (WHERE lag <= 3600) AS BIGINT) AS within_1h,
       CAST(count(*) FILTER (WHERE lag <= 86400) AS BIGINT) AS within_1d,
       CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS later,
       CAST(trunc(max(lag)) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY stage_id ORDER BY stage_id
