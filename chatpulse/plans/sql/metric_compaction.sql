-- Compacted metric topics: latest value per (topic, key), parsed into label, window and count.
WITH
-- include: metric_rows
SELECT * FROM compacted
