-- accepted and refused posts
WITH p AS (SELECT coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT'
                           AND len(json_keys(try_cast(body AS JSON))) > 0, false) AS ok FROM metric_posts)
SELECT count_if(ok) AS events_received, count_if(NOT ok) AS rejected FROM p
