-- Burst starts per 60 s window every 10 s; stream time over burst starts; 86340000 ms lateness limit.
WITH
-- include: history_rows
,
-- include: history_starts
, streamed AS (SELECT *, max(t) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stream_time FROM starts),
entries AS (
    SELECT (t // 10000 - j) * 10000 AS ws FROM streamed, range(6) AS r(j)
    WHERE (t // 10000 - j) * 10000 >= 0 AND (t // 10000 - j) * 10000 + 60000 > stream_time - 86340000
)
SELECT ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM entries GROUP BY ws
