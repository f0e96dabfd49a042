-- Fresh metric results merged into the compacted metric topics: fresh values win per (topic, key).
WITH
-- include: decoded_messages
,
-- include: all_metric_rows
,
-- include: metric_rows
SELECT coalesce(n.topic, c.topic) AS topic, coalesce(n.record_key, c.key) AS key,
       CASE WHEN n.record_key IS NOT NULL THEN n.record_value ELSE c.value END AS value,
       CASE WHEN n.record_key IS NOT NULL THEN 'new' ELSE 'existing' END AS source
FROM all_records n FULL OUTER JOIN compacted c ON n.topic = c.topic AND n.record_key = c.key
