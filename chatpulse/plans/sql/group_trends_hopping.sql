-- Chat-group mentions per 60 s window every 10 s over all history.
WITH
-- include: history_rows
, mentions AS (SELECT t, unnest(topics) AS chat_group FROM timed),
entries AS (
    SELECT chat_group, (t // 10000 - j) * 10000 AS ws FROM mentions, range(6) AS r(j)
    WHERE chat_group IS NOT NULL AND (t // 10000 - j) * 10000 >= 0
)
SELECT chat_group, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM entries GROUP BY ALL
