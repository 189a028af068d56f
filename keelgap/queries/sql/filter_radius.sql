SELECT *, distance_km(lat, lon, 55.225e0, 14.245e0) AS dist_center_km
FROM filter_bbox
WHERE dist_center_km <= 92.6e0
