-- request ids delivered more than once
WITH p AS (SELECT published_at, payload, try_cast(payload AS JSON) AS j FROM request_log),
r AS (SELECT published_at, payload, json_extract_string(j, '$.request_id') AS request_id FROM p
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.request_id') = 'VARCHAR')
SELECT request_id, count(*) AS copies, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at, count(DISTINCT payload) = 1 AS same_payload
FROM r GROUP BY request_id HAVING count(*) >= 2
