-- Latency per stage: the value at rank ceil(q * n), from the sorted latencies themselves.
WITH t AS (
    SELECT transaction_id, CAST(substr(stage_id, 4) AS INTEGER) AS stage, min(happened_at) AS at
    FROM stage_times WHERE happened_at IS NOT NULL AND regexp_full_match(stage_id, 'STG[1-7]') GROUP BY 1, 2
    UNION ALL SELECT transaction_id, 0, timestamp FROM clean_txn
),
l AS (
    SELECT b.transaction_id, b.stage, (epoch_us(b.at) - epoch_us(a.at)) // 1000 AS ms
    FROM t b JOIN t a ON a.transaction_id = b.transaction_id AND a.stage = b.stage - 1
    WHERE b.at >= a.at AND b.transaction_id IN (SELECT transaction_id FROM clean_txn)
),
s AS (
    SELECT stage, ms, row_number() OVER (PARTITION BY transaction_id ORDER BY ms DESC, stage) = 1 AS slowest,
           EXISTS (FROM stage_events e WHERE e.transaction_id = l.transaction_id AND e.stage_id = 'STG' || l.stage
                   AND e.stage_status = 'FAILED') AS failed
    FROM l
),
g AS (
    SELECT stage, list(ms ORDER BY ms) AS all_ms, list(ms ORDER BY ms) FILTER (WHERE failed) AS failed_ms,
           count(*) FILTER (WHERE slowest) AS slowest
    FROM s GROUP BY 1
)
SELECT 'STG' || n AS stage_id, COALESCE(len(all_ms), 0) AS timed,
       all_ms[(len(all_ms) * 50 + 99) // 100] AS p50_ms, all_ms[(len(all_ms) * 95 + 99) // 100] AS p95_ms,
       all_ms[(len(all_ms) * 99 + 99) // 100] AS p99_ms, failed_ms[(len(failed_ms) * 50 + 99) // 100] AS failed_p50_ms,
       COALESCE(slowest, 0) AS slowest
FROM range(1, 8) r(n) LEFT JOIN g ON stage = n ORDER BY n
