-- The landed topic: each distinct (partition, offset) record once, unchanged.
SELECT DISTINCT key, value, partition, "offset", "timestamp" FROM chat_records
