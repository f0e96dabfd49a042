-- One row per (burst start, window it enters) with the window's running count in arrival order.
WITH
-- include: decoded_messages
,
-- include: all_metric_rows
SELECT ws AS window_start_ms, ws + 60000 AS window_end_ms,
       row_number() OVER (PARTITION BY ws ORDER BY arrival_no) AS count, partition, "offset",
       'user@' || ws || '->' || (ws + 60000) AS record_key,
       (row_number() OVER (PARTITION BY ws ORDER BY arrival_no))::VARCHAR AS record_value
FROM au_entries
