-- Message history rows with a non-negative timestamp, event time as t.
timed AS (
    SELECT *, "timestamp" AS t FROM message_log WHERE "timestamp" >= 0
)
