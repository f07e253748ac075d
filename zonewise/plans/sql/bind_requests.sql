-- request messages bound to typed parameters with the responder's defaults
WITH rq AS (SELECT msg_partition, msg_offset, try_cast(payload AS JSON) AS j FROM request_log),
b AS (SELECT msg_partition, msg_offset, coalesce(json_type(j) = 'OBJECT', false) AS parsed, j,
  CASE WHEN json_type(j, '$.confidence_min') IS NULL THEN 0.0
       WHEN json_type(j, '$.confidence_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.confidence_min') AS DOUBLE)
       WHEN json_type(j, '$.confidence_min') = 'VARCHAR'
            AND regexp_full_match(lower(trim(json_extract_string(j, '$.confidence_min'))), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?(nan|inf|infinity)')
       THEN TRY_CAST(trim(json_extract_string(j, '$.confidence_min')) AS DOUBLE) END AS c,
  CASE WHEN json_type(j, '$.bins') IS NULL THEN 5
       WHEN json_type(j, '$.bins') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.bins') AS INTEGER)
       WHEN json_type(j, '$.bins') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(j, '$.bins') AS DOUBLE)) AS INTEGER)
       WHEN json_type(j, '$.bins') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.bins')), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(json_extract_string(j, '$.bins')) AS INTEGER) END AS b0
  FROM rq),
bound AS (SELECT msg_partition, msg_offset, parsed,
  CASE WHEN parsed AND json_type(j, '$.request_id') = 'VARCHAR' THEN json_extract_string(j, '$.request_id') END AS request_id,
  CASE WHEN parsed AND json_type(j, '$.operacion') = 'VARCHAR' THEN json_extract_string(j, '$.operacion') END AS op,
  CASE WHEN parsed AND json_type(j, '$.zona_id') = 'VARCHAR' THEN json_extract_string(j, '$.zona_id') END AS zone,
  CASE WHEN parsed AND json_type(j, '$.zona_id_a') = 'VARCHAR' THEN json_extract_string(j, '$.zona_id_a') END AS zone_a,
  CASE WHEN parsed AND json_type(j, '$.zona_id_b') = 'VARCHAR' THEN json_extract_string(j, '$.zona_id_b') END AS zone_b,
  CASE WHEN parsed THEN c END AS min_confidence,
  CASE WHEN parsed AND b0 >= 1 THEN b0 END AS bins
  FROM b)
SELECT *, CASE WHEN NOT parsed THEN 'payload is not a JSON object'
               WHEN min_confidence IS NULL THEN 'confidence_min is not a number'
               WHEN bins IS NULL THEN 'bins is not a whole number of at least 1' END AS error
FROM bound
