-- The message-rate output records: key message@start->end and the count as text.
WITH
-- include: decoded_messages
,
-- include: all_metric_rows
SELECT record_key AS key, record_value AS value FROM all_records WHERE topic = 'messages-per-60s'
