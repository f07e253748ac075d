-- sends per forwarded miss (key, start time)
WITH p AS (SELECT published_at, try_cast(payload AS JSON) AS j FROM miss_log),
m AS (SELECT published_at, json_extract_string(j, '$.key') AS key,
        CAST(json_extract(j, '$.inicio') AS DOUBLE) AS inicio,
        CASE WHEN json_type(j, '$.retry_count') IS NULL THEN 0
             WHEN json_type(j, '$.retry_count') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(j, '$.retry_count') AS INTEGER) END AS rc
      FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.key') = 'VARCHAR'
                   AND length(json_extract_string(j, '$.key')) > 0
                   AND json_type(j, '$.inicio') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT key, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(round(inicio * 1000000) AS BIGINT))
         AS started_at,
       count(*) AS sends, max(rc) AS max_retry, min(published_at) AS first_sent_at, max(published_at) AS last_sent_at
FROM m WHERE abs(inicio) < 9223372036854 GROUP BY 1, 2
