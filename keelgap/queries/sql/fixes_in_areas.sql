SELECT area_id, kind, f.*
FROM filter_valid f
JOIN watch_areas ON distance_m(lat, lon, center_lat, center_lon) <= radius_nm * 1852
WHERE (start_date IS NULL OR utc_day(ts) >= start_date)
  AND (end_date IS NULL OR utc_day(ts) <= end_date)
