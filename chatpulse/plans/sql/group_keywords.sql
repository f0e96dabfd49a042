-- The ten words that mark each chat group's messages most: messages with the word times ln(groups / groups with the word).
WITH mentions AS (
    SELECT seq, content, unnest(list_distinct(topics)) AS chat_group FROM message_log WHERE timestamp >= 0
), found AS (
    SELECT DISTINCT m.seq, m.chat_group, w.word
    FROM mentions m, unnest(regexp_split_to_array(translate(m.content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\n\r]+')) AS w(word)
    WHERE w.word <> ''
), counted AS (
    SELECT chat_group, word, count(*) AS messages, count(*) OVER (PARTITION BY word) AS spread FROM found GROUP BY chat_group, word
), scored AS (
    SELECT chat_group, word, messages, messages * ln((SELECT count(DISTINCT chat_group) FROM mentions) / spread) AS score FROM counted
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY chat_group ORDER BY score DESC, word) AS place FROM scored WHERE score > 0
)
SELECT chat_group, place, word, messages, score FROM placed WHERE place <= 10
