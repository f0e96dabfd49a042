-- Group mentions per 10 s window in seq order; stream time over mentions; 86390000 ms lateness limit.
WITH
-- include: history_rows
, mentions AS (SELECT * FROM (SELECT seq, t, unnest(topics) AS chat_group FROM timed) WHERE chat_group IS NOT NULL),
streamed AS (SELECT *, max(t) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stream_time FROM mentions)
SELECT chat_group, (t // 10000) * 10000 AS window_start_ms, (t // 10000) * 10000 + 10000 AS window_end_ms, count(*) AS count
FROM streamed WHERE (t // 10000) * 10000 + 10000 > stream_time - 86390000 GROUP BY ALL
