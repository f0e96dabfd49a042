-- Group trends: mentions per group per 10 s window; stream time runs over mentions only and a
-- mention enters its window only while window end > stream time - 86390000 ms.
WITH
-- include: decoded_messages
, mentions AS (
    SELECT arrival_no, t, unnest(topics) AS label FROM arrivals
),
named AS (
    SELECT * FROM mentions WHERE label IS NOT NULL
),
streamed AS (
    SELECT *, max(t) OVER (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS stream_time FROM named
),
entries AS (
    SELECT label, (t // 10000) * 10000 AS ws FROM streamed
    WHERE (t // 10000) * 10000 + 10000 > stream_time - 86390000
)
SELECT label, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS count,
       label || '@' || ws || '->' || (ws + 10000) AS record_key, count(*)::VARCHAR AS record_value
FROM entries GROUP BY label, ws
