-- rows of zone Z1 at confidence 0.5 or more
SELECT feature_id, zone, area, confidence
FROM features
WHERE zone = 'Z1' AND confidence IS NOT NULL AND NOT isnan(confidence) AND confidence >= 0.5
