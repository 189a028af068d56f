SELECT * FROM fixes
WHERE ts IS NOT NULL AND mmsi > 0
  AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
  AND coalesce(mobile_type, 'Class A') IN ('Class A', 'Class B')
