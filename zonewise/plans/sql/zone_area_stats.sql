-- Q2 over listed zones plus Z9 at thresholds 0.3, 0.5, 0.7
WITH zl AS (SELECT zone FROM zone_areas UNION SELECT 'Z9'),
g AS (SELECT zl.zone, t.c AS min_confidence
      FROM zl CROSS JOIN (SELECT unnest([0.3, 0.5, 0.7]::DOUBLE[]) AS c) t),
f AS (SELECT zone, area, confidence FROM features WHERE confidence IS NOT NULL AND NOT isnan(confidence))
SELECT g.zone, g.min_confidence,
       CASE WHEN count(f.zone) = 0 THEN 0.0 ELSE avg(f.area) END AS avg_area,
       coalesce(sum(f.area), 0.0) AS total_area
FROM g LEFT JOIN f ON f.zone = g.zone AND f.confidence >= g.min_confidence
GROUP BY g.zone, g.min_confidence
