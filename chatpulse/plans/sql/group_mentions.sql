-- One row per non-null chat group named by a history message, with its 1-based position.
SELECT seq, position, chat_group FROM (
    SELECT seq, unnest(topics) AS chat_group, generate_subscripts(topics, 1)::INTEGER AS position FROM message_log
) WHERE chat_group IS NOT NULL
