-- History rows that are not repeats: no smaller seq with the same sender within 30 s either side.
starts AS (
    SELECT m.* FROM timed m
    WHERE m.sender IS NULL OR NOT EXISTS (
        SELECT 1 FROM timed e
        WHERE e.sender = m.sender AND e.seq < m.seq AND e.t BETWEEN m.t - 30000 AND m.t + 30000)
)
