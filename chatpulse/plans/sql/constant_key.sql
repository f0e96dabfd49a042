-- Accepted topic records re-keyed to the label 'message'.
WITH
-- include: decoded_messages
SELECT partition, "offset", 'message' AS label, t AS event_time_ms FROM arrivals
