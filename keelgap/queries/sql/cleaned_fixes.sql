SELECT * EXCLUDE (p)
FROM (SELECT *, lag(f) OVER (PARTITION BY mmsi ORDER BY ts, fix_id) AS p FROM filter_radius f)
WHERE p.ts IS NULL OR p.ts = ts
   OR distance_km(p.lat, p.lon, lat, lon) / 1.852e0 / ((epoch(ts) - epoch(p.ts)) / 3600) <= 60
