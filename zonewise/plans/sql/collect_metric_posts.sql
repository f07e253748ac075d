-- accepted posts (non-empty JSON objects) with defaults for absent fields
WITH p AS (SELECT received_at, body, try_cast(body AS JSON) AS j FROM metric_posts),
a AS (SELECT * FROM p WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0)
SELECT received_at,
  CASE WHEN json_type(j, '$.timestamp') IS NULL THEN epoch_us(received_at) / 1000000.0
       WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.timestamp') AS DOUBLE) END AS timestamp,
  CASE WHEN json_type(j, '$.tipo') IS NULL THEN 'unknown'
       WHEN json_type(j, '$.tipo') = 'VARCHAR' THEN json_extract_string(j, '$.tipo') END AS kind,
  CASE WHEN json_type(j, '$.clave') = 'VARCHAR' THEN json_extract_string(j, '$.clave') END AS key,
  CASE WHEN json_type(j, '$.retry_count') IS NULL THEN 0
       WHEN json_type(j, '$.retry_count') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.retry_count') AS INTEGER) END AS retry_count,
  CASE WHEN json_type(j, '$.latencia') IS NULL THEN 0.0
       WHEN json_type(j, '$.latencia') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.latencia') AS DOUBLE) END AS latency,
  CASE WHEN json_type(j, '$.service') IS NULL THEN 'cache'
       WHEN json_type(j, '$.service') = 'VARCHAR' THEN json_extract_string(j, '$.service') END AS service,
  body
FROM a
