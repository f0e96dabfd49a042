-- One row per non-null group mention of each accepted topic record, with its 1-based position.
WITH
-- include: decoded_messages
SELECT partition, "offset", position, label, t AS event_time_ms FROM (
    SELECT partition, "offset", t, unnest(topics) AS label, generate_subscripts(topics, 1)::INTEGER AS position FROM arrivals
) WHERE label IS NOT NULL
