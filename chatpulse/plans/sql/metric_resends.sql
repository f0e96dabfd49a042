-- Per metric topic: records, resends (a later record repeating an earlier key and value) and distinct keys.
WITH ordered AS (
    SELECT topic, key, value,
           row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", partition, "offset") AS nth
    FROM metric_records
)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE nth > 1) AS resends, count(DISTINCT key) AS keys
FROM ordered GROUP BY topic
