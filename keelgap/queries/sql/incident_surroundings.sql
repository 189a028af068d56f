-- Other vessels' valid fixes from ten minutes before an incident to two hours after.
SELECT incident_id, f.*, seconds(f.ts) - seconds(i.ts) AS delay,
       distance_m(f.lat, f.lon, i.lat, i.lon) AS dist_m
FROM (SELECT * FROM incidents WHERE abs(lat) <= 90 AND abs(lon) <= 180) i
JOIN filter_valid f ON epoch(f.ts) BETWEEN epoch(i.ts) - 600 AND epoch(i.ts) + 7200
WHERE NOT coalesce(mmsi IN (mmsi_a, mmsi_b), false)
