-- Group mentions of accepted topic records per 10 s window, without a lateness limit.
WITH
-- include: decoded_messages
, mentions AS (SELECT t, unnest(topics) AS label FROM arrivals)
SELECT label, (t // 10000) * 10000 AS window_start_ms, (t // 10000) * 10000 + 10000 AS window_end_ms, count(*) AS count
FROM mentions WHERE label IS NOT NULL GROUP BY ALL
