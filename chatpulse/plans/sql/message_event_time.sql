-- Event time of each history message with a non-negative timestamp.
WITH
-- include: history_rows
SELECT seq, "timestamp" AS timestamp_ms, make_timestamp("timestamp" * 1000) AS event_time FROM timed
