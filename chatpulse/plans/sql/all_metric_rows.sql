-- Rows of the three metrics over the decoded topic, each with its own stream time and lateness limit.
mr_streamed AS (
    SELECT *, max(t) OVER (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS stream_time FROM arrivals
),
mr_entries AS (
    SELECT arrival_no, partition, "offset", (t // 10000 - j) * 10000 AS ws FROM mr_streamed, range(6) AS r(j)
    WHERE (t // 10000 - j) * 10000 >= 0 AND (t // 10000 - j) * 10000 + 60000 > stream_time - 86340000
),
gt_named AS (
    SELECT * FROM (SELECT arrival_no, partition, "offset", t, unnest(topics) AS label FROM arrivals) WHERE label IS NOT NULL
),
gt_streamed AS (
    SELECT *, max(t) OVER (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS stream_time FROM gt_named
),
gt_entries AS (
    SELECT arrival_no, partition, "offset", label, (t // 10000) * 10000 AS ws FROM gt_streamed
    WHERE (t // 10000) * 10000 + 10000 > stream_time - 86390000
),
au_starts AS (
    SELECT m.* FROM arrivals m
    WHERE m.sender IS NULL OR NOT EXISTS (
        SELECT 1 FROM arrivals e
        WHERE e.sender = m.sender AND e.arrival_no < m.arrival_no AND e.t BETWEEN m.t - 30000 AND m.t + 30000)
),
au_streamed AS (
    SELECT *, max(t) OVER (ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS stream_time FROM au_starts
),
au_entries AS (
    SELECT arrival_no, partition, "offset", (t // 10000 - j) * 10000 AS ws FROM au_streamed, range(6) AS r(j)
    WHERE (t // 10000 - j) * 10000 >= 0 AND (t // 10000 - j) * 10000 + 60000 > stream_time - 86340000
),
all_rows AS (
    SELECT 'messages-per-60s' AS topic, 'message' AS label, ws AS window_start_ms, ws + 60000 AS window_end_ms, count(*) AS count FROM mr_entries GROUP BY ws
    UNION ALL
    SELECT 'groups-messages-per-10s', label, ws, ws + 10000, count(*) FROM gt_entries GROUP BY label, ws
    UNION ALL
    SELECT 'active-users-10s', 'user', ws, ws + 60000, count(*) FROM au_entries GROUP BY ws
),
all_records AS (
    SELECT *, label || '@' || window_start_ms || '->' || window_end_ms AS record_key, count::VARCHAR AS record_value FROM all_rows
)
