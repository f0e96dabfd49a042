-- Message rate: messages per 60 s window every 10 s, a record entering a window only while
-- window end > (largest event time arrived so far) - 86340000 ms.
WITH
-- include: decoded_messages
, streamed AS (
    SELECT *, max(t) OVER (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS stream_time FROM arrivals
),
entries AS (
    SELECT (t // 10000 - j) * 10000 AS ws FROM streamed, range(6) AS r(j)
    WHERE (t // 10000 - j) * 10000 >= 0 AND (t // 10000 - j) * 10000 + 60000 > stream_time - 86340000
)
SELECT 'message' AS label, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count,
       'message@' || ws || '->' || (ws + 60000) AS record_key, count(*)::VARCHAR AS record_value
FROM entries GROUP BY ws
