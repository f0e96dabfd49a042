-- Latest value per (topic, key) of the metric topics, keys whose latest value is null removed, parsed.
latest AS (
    SELECT topic, key, value FROM metric_records
    QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
),
compacted AS (
    SELECT topic, key,
        CASE WHEN strpos(key, '@') > 0 THEN regexp_extract(key, '^(.*)@[^@]*$', 1, 's') END AS label,
        CASE WHEN strpos(key, '@') > 0 AND regexp_full_match(split_part(key, '@', -1), '[0-9]+->[0-9]+')
             THEN TRY_CAST(split_part(split_part(key, '@', -1), '->', 1) AS BIGINT) END AS window_start_ms,
        CASE WHEN strpos(key, '@') > 0 AND regexp_full_match(split_part(key, '@', -1), '[0-9]+->[0-9]+')
             THEN TRY_CAST(split_part(split_part(key, '@', -1), '->', 2) AS BIGINT) END AS window_end_ms,
        value,
        CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END AS count
    FROM latest WHERE value IS NOT NULL
)
