-- Every two valid fixes of different vessels under way within 30 seconds and 150 m.
WITH under_way AS (SELECT * FROM filter_valid WHERE sog BETWEEN 1 AND 45)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b,
       a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
       distance_m(a.lat, a.lon, b.lat, b.lon) AS dist_m
FROM under_way a JOIN under_way b ON epoch(b.ts) BETWEEN epoch(a.ts) - 30 AND epoch(a.ts) + 30
WHERE b.mmsi - a.mmsi > 0 AND dist_m <= 150
