-- Sender repeats: an earlier seq with the same sender and timestamp within [t - 30000, t + 30000].
WITH
-- include: history_rows
SELECT m.seq, m.sender, m."timestamp",
       m.sender IS NOT NULL AND EXISTS (
           SELECT 1 FROM timed e WHERE e.sender = m.sender AND e.seq < m.seq AND e.t BETWEEN m.t - 30000 AND m.t + 30000
       ) AS is_repeat
FROM timed m
