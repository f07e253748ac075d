-- replies with a key, with their latency from the first miss
WITH p AS (SELECT *, try_cast(payload AS JSON) AS j FROM response_log),
r AS (SELECT msg_partition, msg_offset, published_at, json_extract_string(j, '$.key') AS key,
        CASE WHEN json_type(j, '$.inicio') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.inicio') AS DOUBLE) END AS inicio,
        CASE WHEN json_type(j, '$.retry_count') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(j, '$.retry_count') AS INTEGER) END AS retry_count
      FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.key') = 'VARCHAR'
                   AND length(json_extract_string(j, '$.key')) > 0),
c AS (SELECT msg_partition, msg_offset, key, published_at AS received_at,
        coalesce(CASE WHEN abs(inicio) < 9223372036854 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
                      + to_microseconds(CAST(round(inicio * 1000000) AS BIGINT)) END, published_at) AS started_at,
        retry_count FROM r)
SELECT msg_partition, msg_offset, key, received_at, started_at,
       (epoch_us(received_at) - epoch_us(started_at)) / 1000000.0 AS latency_s, retry_count FROM c
