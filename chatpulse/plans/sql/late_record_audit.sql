-- For each history message: windows containing it and how many of them it entered under the lateness limit.
WITH
-- include: history_rows
, streamed AS (SELECT *, max(t) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stream_time FROM timed)
SELECT seq, "timestamp",
       least(6, t // 10000 + 1)::INTEGER AS windows,
       (SELECT count(*) FROM range(6) AS r(j)
        WHERE (t // 10000 - j) * 10000 >= 0 AND (t // 10000 - j) * 10000 + 60000 > stream_time - 86340000)::INTEGER AS entered
FROM streamed
