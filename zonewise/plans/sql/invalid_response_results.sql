-- replies whose result does not have the shape of their key's operation
WITH p AS (SELECT *, try_cast(payload AS JSON) AS j FROM response_log),
r AS (SELECT msg_partition, msg_offset, json_extract_string(j, '$.key') AS key, json_extract(j, '$.resultado') AS res
      FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.key') = 'VARCHAR'
                   AND length(json_extract_string(j, '$.key')) > 0),
s AS (SELECT *, split_part(key, ':', 1) AS prefix, json_type(res) AS rt FROM r),
f AS (SELECT *, rt = 'OBJECT' AND CASE prefix
   WHEN 'count' THEN coalesce(json_type(res, '$.conteo') IN ('UBIGINT', 'BIGINT')
                              AND TRY_CAST(json_extract(res, '$.conteo') AS HUGEINT) >= 0, false)
   WHEN 'area' THEN coalesce(json_type(res, '$.promedio_area') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                             AND json_type(res, '$.total_area') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)
   WHEN 'density' THEN coalesce(json_type(res, '$.densidad') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)
   WHEN 'dist' THEN coalesce(json_type(res, '$.bins') IN ('UBIGINT', 'BIGINT')
                             AND TRY_CAST(json_extract(res, '$.bins') AS HUGEINT) >= 1
                             AND json_type(res, '$.histograma') = 'ARRAY'
                             AND (json_array_length(res, '$.histograma') = 0
                                  OR json_array_length(res, '$.histograma') = TRY_CAST(json_extract(res, '$.bins') AS HUGEINT))
                             AND coalesce(list_bool_and(list_transform(json_extract(res, '$.histograma[*]'),
                                   lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.intervalo') = 'VARCHAR'
                                             AND json_type(e, '$.frecuencia') IN ('UBIGINT', 'BIGINT')
                                             AND TRY_CAST(json_extract(e, '$.frecuencia') AS HUGEINT) >= 0, false))), true),
                             false)
   ELSE false END AS fits FROM s)
SELECT msg_partition, msg_offset, key,
       CASE WHEN res IS NULL OR rt = 'NULL' THEN 'null_result'
            WHEN prefix NOT IN ('count', 'area', 'density', 'dist') THEN 'unknown_prefix'
            ELSE 'shape' END AS reason
FROM f WHERE res IS NULL OR rt = 'NULL' OR prefix NOT IN ('count', 'area', 'density', 'dist') OR NOT coalesce(fits, false)
