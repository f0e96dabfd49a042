-- The five most-mentioned chat groups per UTC hour of history, ties by group text, with their share of mentions.
WITH
-- include: history_rows
, counts AS (
    SELECT (t // 3600000) * 3600000 AS window_start_ms, chat_group, count(*) AS count
    FROM (SELECT t, unnest(topics) AS chat_group FROM timed) WHERE chat_group IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, chat_group) AS rank,
           count / sum(count) OVER (PARTITION BY window_start_ms) AS share
    FROM counts
)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, rank::INTEGER AS rank, chat_group, count, share
FROM ranked WHERE rank <= 5
