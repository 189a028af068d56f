SELECT 1 AS stage_no, 'loaded' AS stage, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels
FROM fixes
UNION ALL SELECT 2, 'valid', count(*), count(DISTINCT mmsi) FROM filter_valid
UNION ALL SELECT 3, 'in_month', count(*), count(DISTINCT mmsi) FROM filter_time_range
UNION ALL SELECT 4, 'in_area', count(*), count(DISTINCT mmsi) FROM filter_radius
UNION ALL SELECT 5, 'cleaned', count(*), count(DISTINCT mmsi) FROM cleaned_fixes
UNION ALL SELECT 6, 'no_service', count(*), count(DISTINCT mmsi) FROM drop_service
UNION ALL SELECT 7, 'moving', count(*), count(DISTINCT mmsi) FROM moving_fixes
