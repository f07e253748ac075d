-- listed zones ranked by density at threshold 0.5; ties share a rank
WITH f AS (SELECT zone FROM features
           WHERE confidence IS NOT NULL AND NOT isnan(confidence) AND confidence >= 0.5),
d AS (SELECT za.zone, CAST(count(f.zone) AS DOUBLE) / za.zone_area AS density
      FROM zone_areas za LEFT JOIN f ON f.zone = za.zone GROUP BY za.zone, za.zone_area)
SELECT zone, density, CAST(rank() OVER (ORDER BY density DESC) AS INTEGER) AS density_rank FROM d
