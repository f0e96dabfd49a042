-- Sender burst starts per UTC day.
WITH
-- include: history_rows
,
-- include: history_starts
SELECT (t // 86400000) * 86400000 AS window_start_ms, (t // 86400000) * 86400000 + 86400000 AS window_end_ms, count(*) AS count
FROM starts GROUP BY ALL
