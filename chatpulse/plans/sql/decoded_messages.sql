-- Decoded chat topic records, stated directly in DuckDB SQL over the chat_records table:
-- one row per distinct (partition, offset), with the five message fields and whether the payload is rejected.
rec AS (
    SELECT key, value, partition, "offset", "timestamp" AS broker_ts
    FROM chat_records
    QUALIFY row_number() OVER (PARTITION BY partition, "offset" ORDER BY "timestamp") = 1
),
txt AS (
    SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS s
    FROM rec
),
obj AS (
    -- the first JSON value of the text: the whole text, or the shortest valid prefix ending at a brace
    SELECT *, CASE
        WHEN s IS NULL THEN NULL
        WHEN json_valid(s) THEN s
        ELSE substr(s, 1, list_filter(
                 list_filter(generate_series(1, length(s)), lambda i: substr(s, i, 1) = '}'),
                 lambda i: json_valid(substr(s, 1, i)))[1])
    END AS j
    FROM txt
),
kinds AS (
    SELECT *,
        CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys,
        CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.sender') END AS k_sender,
        CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.content') END AS k_content,
        CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.timestamp') END AS k_ts,
        CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.topics') END AS k_topics,
        CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.topic') END AS k_topic
    FROM obj
),
vals AS (
    SELECT *,
        CASE k_sender WHEN 'VARCHAR' THEN j ->> '$.sender' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.sender')::VARCHAR END AS v_sender,
        CASE k_content WHEN 'VARCHAR' THEN j ->> '$.content' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.content')::VARCHAR END AS v_content,
        CASE k_topic WHEN 'VARCHAR' THEN j ->> '$.topic' WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.topic')::VARCHAR END AS v_topic,
        CASE
            WHEN k_ts IS NULL OR k_ts = 'NULL' THEN 0::BIGINT
            WHEN k_ts = 'VARCHAR' THEN TRY_CAST(trunc(TRY_CAST(trim(j ->> '$.timestamp') AS DECIMAL(38, 18))) AS BIGINT)
            WHEN k_ts IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(json_extract(j, '$.timestamp')::VARCHAR AS DECIMAL(38, 18))) AS BIGINT)
        END AS v_ts,
        CASE WHEN k_topics = 'ARRAY' THEN json_extract(j, '$.topics')::JSON[] END AS topics_json
    FROM kinds
),
decoded AS (
    SELECT key, partition, "offset", broker_ts,
        v_sender AS sender, v_content AS content, v_ts AS "timestamp",
        list_transform(topics_json, lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN NULL ELSE e::VARCHAR END) AS topics,
        v_topic AS topic,
        (j IS NULL
         OR keys IS NULL
         OR len(list_filter(keys, lambda k: k NOT IN ('sender', 'content', 'timestamp', 'topics', 'topic'))) > 0
         OR coalesce(k_sender IN ('OBJECT', 'ARRAY'), false)
         OR coalesce(k_content IN ('OBJECT', 'ARRAY'), false)
         OR coalesce(k_topic IN ('OBJECT', 'ARRAY'), false)
         OR v_ts IS NULL
         OR (k_topics IS NOT NULL AND k_topics NOT IN ('NULL', 'ARRAY'))
         OR coalesce(list_bool_or(list_transform(topics_json, lambda e: json_type(e) IN ('OBJECT', 'ARRAY'))), false)
        ) AS rejected,
        CASE
            WHEN value IS NULL THEN 'null value'
            WHEN octet_length(value) = 0 THEN 'empty value'
            WHEN s IS NULL THEN 'invalid utf-8'
            WHEN regexp_full_match(s, '[ \t\n\r]*') THEN 'blank payload'
            WHEN j IS NULL OR keys IS NULL THEN 'not a json object'
            WHEN len(list_filter(keys, lambda k: k NOT IN ('sender', 'content', 'timestamp', 'topics', 'topic'))) > 0 THEN 'unknown field'
            WHEN coalesce(k_sender IN ('OBJECT', 'ARRAY'), false) THEN 'sender is not a scalar'
            WHEN coalesce(k_content IN ('OBJECT', 'ARRAY'), false) THEN 'content is not a scalar'
            WHEN coalesce(k_topic IN ('OBJECT', 'ARRAY'), false) THEN 'topic is not a scalar'
            WHEN v_ts IS NULL THEN 'timestamp is not a number'
            WHEN k_topics IS NOT NULL AND k_topics NOT IN ('NULL', 'ARRAY') THEN 'topics is not an array'
            WHEN coalesce(list_bool_or(list_transform(topics_json, lambda e: json_type(e) IN ('OBJECT', 'ARRAY'))), false) THEN 'topics element is not a scalar'
        END AS reason,
        value
    FROM vals
),
arrivals AS (
    -- accepted messages with non-negative event time, numbered in arrival order
    SELECT *, "timestamp" AS t, row_number() OVER (ORDER BY broker_ts, partition, "offset") AS arrival_no
    FROM decoded
    WHERE NOT rejected AND "timestamp" >= 0
)
