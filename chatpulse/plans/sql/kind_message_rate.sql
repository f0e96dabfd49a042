-- Messages of each kind per 10 s tumbling window.
WITH
-- include: history_rows
SELECT topic AS kind, (t // 10000) * 10000 AS window_start_ms, (t // 10000) * 10000 + 10000 AS window_end_ms, count(*) AS count
FROM timed WHERE topic IS NOT NULL GROUP BY ALL
