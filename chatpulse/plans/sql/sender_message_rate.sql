-- Each sender's messages per 60 s window every 10 s.
WITH
-- include: history_rows
, entries AS (
    SELECT sender, (t // 10000 - j) * 10000 AS ws FROM timed, range(6) AS r(j)
    WHERE sender IS NOT NULL AND (t // 10000 - j) * 10000 >= 0
)
SELECT sender, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM entries GROUP BY ALL
