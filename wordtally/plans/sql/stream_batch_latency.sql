SELECT DISTINCT query_id, run_id, batch_id, triggered_at, input_rows, trigger_ms AS processing_ms,
       10000 - trigger_ms AS headroom_ms, trigger_ms > 10000 AS behind
FROM query_progress
