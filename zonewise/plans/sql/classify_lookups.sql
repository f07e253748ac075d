-- keyed requests labelled hit or miss against the latest earlier write, 60 s TTL
WITH rq AS (SELECT msg_partition, msg_offset, published_at, payload, try_cast(payload AS JSON) AS j FROM request_log),
ro AS (SELECT *,
  CASE WHEN json_type(j, '$.operacion') = 'VARCHAR' THEN json_extract_string(j, '$.operacion') END AS op,
  CASE WHEN json_type(j, '$.request_id') = 'VARCHAR' THEN json_extract_string(j, '$.request_id') END AS request_id,
  CASE WHEN json_type(j, '$.zona_id') IS NULL THEN 'None'
       WHEN json_type(j, '$.zona_id') = 'VARCHAR' THEN json_extract_string(j, '$.zona_id')
       WHEN json_type(j, '$.zona_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.zona_id') AS VARCHAR)
       WHEN json_type(j, '$.zona_id') = 'DOUBLE' THEN CAST(CAST(json_extract(j, '$.zona_id') AS DOUBLE) AS VARCHAR)
       WHEN json_type(j, '$.zona_id') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.zona_id') AS BOOLEAN) THEN 'True' ELSE 'False' END
       WHEN json_type(j, '$.zona_id') = 'NULL' THEN 'None'
       ELSE CAST(json_extract(j, '$.zona_id') AS VARCHAR) END AS kz,
  CASE WHEN json_type(j, '$.confidence_min') IS NULL THEN '0.5'
       WHEN json_type(j, '$.confidence_min') = 'VARCHAR' THEN json_extract_string(j, '$.confidence_min')
       WHEN json_type(j, '$.confidence_min') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.confidence_min') AS VARCHAR)
       WHEN json_type(j, '$.confidence_min') = 'DOUBLE' THEN CAST(CAST(json_extract(j, '$.confidence_min') AS DOUBLE) AS VARCHAR)
       WHEN json_type(j, '$.confidence_min') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.confidence_min') AS BOOLEAN) THEN 'True' ELSE 'False' END
       WHEN json_type(j, '$.confidence_min') = 'NULL' THEN 'None'
       ELSE CAST(json_extract(j, '$.confidence_min') AS VARCHAR) END AS kc,
  CASE WHEN json_type(j, '$.bins') IS NULL THEN '5'
       WHEN json_type(j, '$.bins') = 'VARCHAR' THEN json_extract_string(j, '$.bins')
       WHEN json_type(j, '$.bins') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.bins') AS VARCHAR)
       WHEN json_type(j, '$.bins') = 'DOUBLE' THEN CAST(CAST(json_extract(j, '$.bins') AS DOUBLE) AS VARCHAR)
       WHEN json_type(j, '$.bins') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.bins') AS BOOLEAN) THEN 'True' ELSE 'False' END
       WHEN json_type(j, '$.bins') = 'NULL' THEN 'None'
       ELSE CAST(json_extract(j, '$.bins') AS VARCHAR) END AS kb
  FROM rq WHERE json_type(j) = 'OBJECT'),
rk AS (SELECT msg_partition, msg_offset, published_at, payload, request_id, op,
  CASE op WHEN 'Q1' THEN 'count:' || kz || ':conf=' || kc WHEN 'Q2' THEN 'area:' || kz || ':conf=' || kc
          WHEN 'Q3' THEN 'density:' || kz || ':conf=' || kc WHEN 'Q5' THEN 'dist:' || kz || ':bins=' || kb END AS key
  FROM ro),
wp AS (SELECT published_at, try_cast(payload AS JSON) AS j FROM response_log),
wr AS (SELECT json_extract_string(j, '$.key') AS key, published_at AS written_at FROM wp
       WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.key') = 'VARCHAR' AND length(json_extract_string(j, '$.key')) > 0),
cl AS (SELECT k.msg_partition, k.msg_offset, k.request_id, k.key, k.published_at AS requested_at, k.payload, k.op,
         CASE WHEN w.written_at IS NOT NULL AND epoch_us(k.published_at) - epoch_us(w.written_at) < 60000000
              THEN 'hit' ELSE 'miss' END AS outcome,
         CASE WHEN w.written_at IS NOT NULL AND epoch_us(k.published_at) - epoch_us(w.written_at) < 60000000
              THEN w.written_at END AS written_at
       FROM (SELECT * FROM rk WHERE key IS NOT NULL) k ASOF LEFT JOIN wr w
         ON k.key = w.key AND k.published_at >= w.written_at)
SELECT msg_partition, msg_offset, request_id, key, requested_at, outcome, written_at FROM cl
