-- request messages the cache rejects: unreadable payloads and operations without a key
WITH p AS (SELECT *, try_cast(payload AS JSON) AS j FROM request_log),
q AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj,
             CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.operacion') = 'VARCHAR'
                  THEN json_extract_string(j, '$.operacion') END AS op FROM p)
SELECT msg_partition, msg_offset, published_at,
       CASE WHEN obj AND json_type(j, '$.request_id') = 'VARCHAR' THEN json_extract_string(j, '$.request_id') END
         AS request_id,
       op, CASE WHEN NOT obj THEN 'not_object' ELSE 'no_key' END AS reason, payload
FROM q WHERE NOT obj OR op IS NULL OR op NOT IN ('Q1', 'Q2', 'Q3', 'Q5')
