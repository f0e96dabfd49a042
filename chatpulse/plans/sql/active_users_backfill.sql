-- Sender burst starts per 60 s window every 10 s over all history.
WITH
-- include: history_rows
,
-- include: history_starts
, entries AS (
    SELECT (t // 10000 - j) * 10000 AS ws FROM starts, range(6) AS r(j) WHERE (t // 10000 - j) * 10000 >= 0
)
SELECT ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM entries GROUP BY ws
