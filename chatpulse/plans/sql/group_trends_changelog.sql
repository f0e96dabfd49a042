-- One row per (mention, group window it enters) with the group window's running count in arrival order.
WITH
-- include: decoded_messages
,
-- include: all_metric_rows
SELECT label, ws AS window_start_ms, ws + 10000 AS window_end_ms,
       row_number() OVER (PARTITION BY label, ws ORDER BY arrival_no) AS count, partition, "offset",
       label || '@' || ws || '->' || (ws + 10000) AS record_key,
       (row_number() OVER (PARTITION BY label, ws ORDER BY arrival_no))::VARCHAR AS record_value
FROM gt_entries
