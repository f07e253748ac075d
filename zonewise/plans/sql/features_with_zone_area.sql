-- every feature row with its zone's listed area, 1.0 when unlisted
SELECT f.feature_id, f.zone, f.area, f.confidence, coalesce(za.zone_area, 1.0) AS zone_area
FROM features f LEFT JOIN zone_areas za ON za.zone = f.zone
