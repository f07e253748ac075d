-- keys holding an unexpired result (written in the last 60 s) at each whole minute
WITH wp AS (SELECT published_at, try_cast(payload AS JSON) AS j FROM response_log),
wr AS (SELECT json_extract_string(j, '$.key') AS key, epoch_us(published_at) AS us FROM wp
       WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.key') = 'VARCHAR' AND length(json_extract_string(j, '$.key')) > 0),
per AS (SELECT CAST(ceil(us / 60000000.0) AS BIGINT) * 60000000 AS at_us, count(DISTINCT key) AS live_keys,
               count(*) AS writes_last_minute FROM wr GROUP BY 1),
grid AS (SELECT unnest(generate_series(CAST(floor(min(us) / 60000000.0) AS BIGINT) * 60000000,
                                       CAST(floor(max(us) / 60000000.0) AS BIGINT) * 60000000 + 60000000,
                                       60000000)) AS at_us FROM wr)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(grid.at_us) AS at,
       coalesce(per.live_keys, 0) AS live_keys, coalesce(per.writes_last_minute, 0) AS writes_last_minute
FROM grid LEFT JOIN per ON per.at_us = grid.at_us
