-- Distinct records per partition per 60 s window every 10 s of broker time (ms, microseconds truncated).
WITH rec AS (
    SELECT DISTINCT partition, "offset", epoch_us("timestamp") // 1000 AS ms FROM chat_records
),
entries AS (
    SELECT partition, (ms // 10000 - j) * 10000 AS ws FROM rec, range(6) AS r(j) WHERE (ms // 10000 - j) * 10000 >= 0
)
SELECT partition, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM entries GROUP BY ALL
