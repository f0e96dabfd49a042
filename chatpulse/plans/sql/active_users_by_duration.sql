-- Burst starts per 60 s window every 10 s for repeat durations 15001, 60000 and 300000 ms.
WITH
-- include: history_rows
, durations AS (SELECT * FROM (VALUES (15001), (60000), (300000)) AS v(d)),
starts AS (
    SELECT durations.d AS duration_ms, m.t FROM timed m, durations
    WHERE m.sender IS NULL OR NOT EXISTS (
        SELECT 1 FROM timed e
        WHERE e.sender = m.sender AND e.seq < m.seq
          AND e.t BETWEEN m.t - durations.d // 2 AND m.t + (durations.d - durations.d // 2))
),
entries AS (
    SELECT duration_ms, (t // 10000 - j) * 10000 AS ws FROM starts, range(6) AS r(j) WHERE (t // 10000 - j) * 10000 >= 0
)
SELECT duration_ms::BIGINT AS duration_ms, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM entries GROUP BY ALL
