-- Each accepted record marked as a repeat of its sender (earlier arrival within 30 s either side).
WITH
-- include: decoded_messages
SELECT m.partition, m."offset", m.sender, m.t AS event_time_ms,
       m.sender IS NOT NULL AND EXISTS (
           SELECT 1 FROM arrivals e WHERE e.sender = m.sender AND e.arrival_no < m.arrival_no AND e.t BETWEEN m.t - 30000 AND m.t + 30000
       ) AS is_repeat
FROM arrivals m
