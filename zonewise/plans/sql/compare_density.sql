-- Q4 for every ordered pair of distinct grid zones at thresholds 0.3, 0.5, 0.7
WITH zl AS (SELECT zone FROM zone_areas UNION SELECT 'Z9'),
g AS (SELECT zl.zone, t.c AS min_confidence
      FROM zl CROSS JOIN (SELECT unnest([0.3, 0.5, 0.7]::DOUBLE[]) AS c) t),
f AS (SELECT zone, confidence FROM features WHERE confidence IS NOT NULL AND NOT isnan(confidence)),
n AS (SELECT g.zone, g.min_confidence, count(f.zone) AS cnt
      FROM g LEFT JOIN f ON f.zone = g.zone AND f.confidence >= g.min_confidence
      GROUP BY g.zone, g.min_confidence),
d AS (SELECT n.zone, n.min_confidence, CAST(n.cnt AS DOUBLE) / coalesce(za.zone_area, 1.0) AS density
      FROM n LEFT JOIN zone_areas za ON za.zone = n.zone)
SELECT a.zone AS zone_a, b.zone AS zone_b, a.min_confidence, a.density AS density_a, b.density AS density_b,
       CASE WHEN a.density > b.density THEN a.zone ELSE b.zone END AS winner
FROM d a JOIN d b ON a.min_confidence = b.min_confidence AND a.zone <> b.zone
