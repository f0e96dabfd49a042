-- Per sender: remaining messages, non-repeats, first and last timestamp.
WITH
-- include: history_rows
,
-- include: history_starts
SELECT m.sender, count(*) AS messages, count(s.seq) AS bursts, min(m.t) AS first_ms, max(m.t) AS last_ms
FROM timed m LEFT JOIN starts s ON s.seq = m.seq
WHERE m.sender IS NOT NULL GROUP BY m.sender
