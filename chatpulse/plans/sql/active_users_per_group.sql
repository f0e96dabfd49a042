-- Burst starts within each chat group: repeat id (sender, group), mentions ordered by seq then position.
WITH
-- include: history_rows
, mentions AS (
    SELECT * FROM (SELECT seq, sender, t, unnest(topics) AS chat_group, generate_subscripts(topics, 1) AS p FROM timed)
    WHERE chat_group IS NOT NULL
),
starts AS (
    SELECT m.* FROM mentions m
    WHERE m.sender IS NULL OR NOT EXISTS (
        SELECT 1 FROM mentions e
        WHERE e.sender = m.sender AND e.chat_group = m.chat_group
          AND (e.seq < m.seq OR (e.seq = m.seq AND e.p < m.p))
          AND e.t BETWEEN m.t - 30000 AND m.t + 30000)
),
entries AS (
    SELECT chat_group, (t // 10000 - j) * 10000 AS ws FROM starts, range(6) AS r(j) WHERE (t // 10000 - j) * 10000 >= 0
)
SELECT chat_group, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM entries GROUP BY ALL
