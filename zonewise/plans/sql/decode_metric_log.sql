-- the metrics topic decoded with its six typed fields
WITH p AS (SELECT msg_partition, msg_offset, published_at, try_cast(payload AS JSON) AS j FROM metric_log),
q AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM p),
d0 AS (
  SELECT msg_partition, msg_offset, published_at,
    CASE WHEN obj AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract(j, '$.timestamp') AS DOUBLE) END AS timestamp,
    CASE WHEN obj AND json_type(j, '$.tipo') = 'VARCHAR' THEN json_extract_string(j, '$.tipo') END AS kind,
    CASE WHEN obj AND json_type(j, '$.clave') = 'VARCHAR' THEN json_extract_string(j, '$.clave') END AS key,
    CASE WHEN obj AND json_type(j, '$.retry_count') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(j, '$.retry_count') AS INTEGER) END AS retry_count,
    CASE WHEN obj AND json_type(j, '$.latencia') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract(j, '$.latencia') AS DOUBLE) END AS latency,
    CASE WHEN obj AND json_type(j, '$.service') = 'VARCHAR' THEN json_extract_string(j, '$.service') END AS service,
    NOT obj AS corrupt
  FROM q),
d AS (SELECT msg_partition, msg_offset, published_at, timestamp, kind, key, retry_count, latency, service,
             CASE WHEN abs(timestamp) < 9223372036854 THEN to_timestamp(floor(timestamp)) END AS event_time, corrupt
      FROM d0)
SELECT * FROM d
