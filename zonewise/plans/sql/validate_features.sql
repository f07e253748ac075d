-- feature rows breaking a schema or range rule, with the sorted list of rules broken
WITH r AS (
  SELECT feature_id, zone, area, confidence,
         list_sort(list_filter([
           CASE WHEN zone IS NULL THEN 'zone_null' END,
           CASE WHEN area IS NULL THEN 'area_null' END,
           CASE WHEN area <= 0 THEN 'area_not_positive' END,
           CASE WHEN confidence IS NULL THEN 'confidence_null' END,
           CASE WHEN isnan(confidence) THEN 'confidence_nan' END,
           CASE WHEN NOT isnan(confidence) AND (confidence < 0 OR confidence > 1) THEN 'confidence_out_of_range' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM features)
SELECT * FROM r WHERE len(reasons) > 0
