-- Console lines of group-trends updates: key->value.
WITH
-- include: decoded_messages
,
-- include: all_metric_rows
SELECT label || '@' || ws || '->' || (ws + 10000) || '->' || row_number() OVER (PARTITION BY label, ws ORDER BY arrival_no) AS line
FROM gt_entries
