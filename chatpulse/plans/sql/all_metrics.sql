-- The three metrics over one read of the chat topic, tagged with their output topic.
WITH
-- include: decoded_messages
,
-- include: all_metric_rows
SELECT topic, label, window_start_ms, window_end_ms, count, record_key, record_value FROM all_records
