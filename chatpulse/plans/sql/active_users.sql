-- Active users: records whose sender has no earlier arrival within 30 s either side, counted per
-- 60 s window every 10 s, with stream time over those records and the 86340000 ms lateness limit.
WITH
-- include: decoded_messages
, starts AS (
    SELECT m.* FROM arrivals m
    WHERE m.sender IS NULL OR NOT EXISTS (
        SELECT 1 FROM arrivals e
        WHERE e.sender = m.sender AND e.arrival_no < m.arrival_no AND e.t BETWEEN m.t - 30000 AND m.t + 30000)
),
streamed AS (
    SELECT *, max(t) OVER (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS stream_time FROM starts
),
entries AS (
    SELECT (t // 10000 - j) * 10000 AS ws FROM streamed, range(6) AS r(j)
    WHERE (t // 10000 - j) * 10000 >= 0 AND (t // 10000 - j) * 10000 + 60000 > stream_time - 86340000
)
SELECT 'user' AS label, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count,
       'user@' || ws || '->' || (ws + 60000) AS record_key, count(*)::VARCHAR AS record_value
FROM entries GROUP BY ws
