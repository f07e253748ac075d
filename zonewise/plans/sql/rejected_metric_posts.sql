-- posts the collector refuses, with the reason
WITH p AS (SELECT received_at, body, try_cast(body AS JSON) AS j FROM metric_posts),
r AS (SELECT received_at, body,
        CASE WHEN body IS NULL OR json_type(j) = 'NULL' THEN 'no_body'
             WHEN j IS NULL THEN 'not_json'
             WHEN json_type(j) = 'OBJECT' AND len(json_keys(j)) = 0 THEN 'empty_object'
             WHEN json_type(j) <> 'OBJECT' THEN 'not_object' END AS reason
      FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
