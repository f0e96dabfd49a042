-- Rejected chat topic records with their value and the first failed rule.
WITH
-- include: decoded_messages
SELECT partition, "offset", value, reason FROM decoded WHERE rejected
