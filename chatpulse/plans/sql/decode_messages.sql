-- Accepted chat topic records decoded into the five message fields.
WITH
-- include: decoded_messages
SELECT partition, "offset", sender, content, "timestamp", topics, topic FROM decoded WHERE NOT rejected
