-- seventeen measures per 60 s window sliding by 30 s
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
      FROM d0),
w AS (SELECT d.*, ws FROM d, unnest([CAST(floor(epoch(event_time) / 30) * 30 AS BIGINT),
                                   CAST(floor(epoch(event_time) / 30) * 30 - 30 AS BIGINT)]) AS t(ws)
      WHERE event_time IS NOT NULL),
g AS (SELECT ws, count(*) AS throughput, count_if(kind = 'hit') AS hits, count_if(kind = 'miss') AS misses,
             count_if(kind = 'retry') AS retries, count_if(kind = 'dlq') AS dlq,
             count_if(kind = 'response') AS responses, count_if(kind = 'eviction') AS evictions,
             avg(latency) AS avg_latency, quantile_disc(latency, 0.5) AS p50_latency,
             quantile_disc(latency, 0.95) AS p95_latency, max(latency) AS max_latency,
             avg(retry_count) AS avg_retry, max(retry_count) AS max_retry
      FROM w GROUP BY ws)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end, throughput, hits, misses, retries,
       dlq, responses, evictions, avg_latency, p50_latency, p95_latency, max_latency, avg_retry, max_retry,
       coalesce(hits / nullif(hits + misses, 0), 0.0) AS hit_rate,
       coalesce(misses / nullif(hits + misses, 0), 0.0) AS miss_rate,
       coalesce(retries / nullif(throughput, 0), 0.0) AS retry_rate,
       coalesce(dlq / nullif(throughput, 0), 0.0) AS dlq_rate
FROM g
