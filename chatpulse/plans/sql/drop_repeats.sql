-- Accepted topic records whose sender has no earlier arrival within 30 s either side.
WITH
-- include: decoded_messages
SELECT m.partition, m."offset", m.sender, m.t AS event_time_ms FROM arrivals m
WHERE m.sender IS NULL OR NOT EXISTS (
    SELECT 1 FROM arrivals e WHERE e.sender = m.sender AND e.arrival_no < m.arrival_no AND e.t BETWEEN m.t - 30000 AND m.t + 30000)
