-- Accepted topic records flagged as repeats of their raw record key within 30 s either side.
WITH
-- include: decoded_messages
SELECT m.partition, m."offset", m.key, m.t AS event_time_ms,
       m.key IS NOT NULL AND EXISTS (
           SELECT 1 FROM arrivals e WHERE e.key = m.key AND e.arrival_no < m.arrival_no AND e.t BETWEEN m.t - 30000 AND m.t + 30000
       ) AS is_repeat
FROM arrivals m
