-- Accepted topic records with non-negative payload time and that time as a UTC timestamp.
WITH
-- include: decoded_messages
SELECT partition, "offset", t AS timestamp_ms, make_timestamp(t * 1000) AS event_time FROM arrivals
