-- messages and distinct request ids per operation text
WITH p AS (SELECT try_cast(payload AS JSON) AS j FROM request_log),
q AS (SELECT CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.operacion') = 'VARCHAR'
                  THEN json_extract_string(j, '$.operacion') END AS op,
             CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.request_id') = 'VARCHAR'
                  THEN json_extract_string(j, '$.request_id') END AS rid FROM p)
SELECT op, count(*) AS messages, count(DISTINCT rid) AS distinct_requests,
       count(*) / (SELECT count(*) FROM request_log) AS share
FROM q GROUP BY op
