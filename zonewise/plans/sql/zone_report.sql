-- Q1-Q3 for every listed or seen zone at thresholds 0.0, 0.3, 0.5, 0.7
WITH zl AS (SELECT zone FROM zone_areas UNION SELECT DISTINCT zone FROM features WHERE zone IS NOT NULL),
g AS (SELECT zl.zone, t.c AS min_confidence
      FROM zl CROSS JOIN (SELECT unnest([0.0, 0.3, 0.5, 0.7]::DOUBLE[]) AS c) t),
f AS (SELECT zone, area, confidence FROM features WHERE confidence IS NOT NULL AND NOT isnan(confidence)),
n AS (SELECT g.zone, g.min_confidence, count(f.zone) AS cnt, avg(f.area) AS a, sum(f.area) AS s
      FROM g LEFT JOIN f ON f.zone = g.zone AND f.confidence >= g.min_confidence
      GROUP BY g.zone, g.min_confidence)
SELECT n.zone, n.min_confidence, CAST(n.cnt AS BIGINT) AS feature_count,
       CASE WHEN n.cnt = 0 THEN 0.0 ELSE n.a END AS avg_area, coalesce(n.s, 0.0) AS total_area,
       CAST(n.cnt AS DOUBLE) / coalesce(za.zone_area, 1.0) AS density
FROM n LEFT JOIN zone_areas za ON za.zone = n.zone
