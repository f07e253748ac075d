-- messages and distinct request ids per UTC minute of publish time
WITH p AS (SELECT published_at, try_cast(payload AS JSON) AS j FROM request_log)
SELECT date_trunc('minute', published_at) AS minute, count(*) AS messages,
       count(DISTINCT CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.request_id') = 'VARCHAR'
                           THEN json_extract_string(j, '$.request_id') END) AS distinct_requests
FROM p GROUP BY 1
