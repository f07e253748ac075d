WITH log AS (
    SELECT 'queries' AS topic, * FROM request_log
    UNION ALL SELECT 'cache_miss', * FROM miss_log
    UNION ALL SELECT 'responses', * FROM response_log
    UNION ALL SELECT 'cache_dlq', * FROM dlq_log
    UNION ALL SELECT 'metrics-topic', * FROM metric_log
), message AS (
    SELECT topic, msg_partition, msg_offset, min(published_at) AS published_at, min(payload) AS payload, count(*) AS copies
    FROM log GROUP BY ALL
)
SELECT topic, CAST(published_at AS DATE) AS day, count(*) AS messages, CAST(sum(copies) - count(*) AS BIGINT) AS replays,
       count(*) FILTER (WHERE payload IS NULL OR NOT json_valid(payload) OR NOT coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false)) AS unreadable
FROM message GROUP BY ALL
