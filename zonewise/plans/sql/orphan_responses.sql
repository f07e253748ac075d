-- replies whose key and start time match no forwarded miss
WITH rp AS (SELECT *, try_cast(payload AS JSON) AS j FROM response_log),
r AS (SELECT msg_partition, msg_offset, json_extract_string(j, '$.key') AS key,
        CAST(json_extract(j, '$.inicio') AS DOUBLE) AS inicio
      FROM rp WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.key') = 'VARCHAR'
                    AND length(json_extract_string(j, '$.key')) > 0
                    AND json_type(j, '$.inicio') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
mp AS (SELECT try_cast(payload AS JSON) AS j FROM miss_log),
m AS (SELECT json_extract_string(j, '$.key') AS key, CAST(json_extract(j, '$.inicio') AS DOUBLE) AS inicio
      FROM mp WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.key') = 'VARCHAR'
                    AND json_type(j, '$.inicio') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT msg_partition, msg_offset, key,
       CASE WHEN abs(inicio) < 9223372036854 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
            + to_microseconds(CAST(round(inicio * 1000000) AS BIGINT)) END AS started_at
FROM r WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.key = r.key AND m.inicio = r.inicio)
