-- Records and rejected records per 10 s window of broker time.
WITH
-- include: decoded_messages
SELECT (epoch_us(broker_ts) // 1000 // 10000) * 10000 AS window_start_ms,
       (epoch_us(broker_ts) // 1000 // 10000) * 10000 + 10000 AS window_end_ms,
       count(*) AS records, count(*) FILTER (WHERE rejected) AS rejected
FROM decoded GROUP BY ALL
