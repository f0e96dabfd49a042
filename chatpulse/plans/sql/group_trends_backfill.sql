-- Chat-group mentions per 10 s window over all history, no lateness limit.
WITH
-- include: history_rows
, mentions AS (SELECT t, unnest(topics) AS chat_group FROM timed)
SELECT chat_group, (t // 10000) * 10000 AS window_start_ms, (t // 10000) * 10000 + 10000 AS window_end_ms, count(*) AS count
FROM mentions WHERE chat_group IS NOT NULL GROUP BY ALL
