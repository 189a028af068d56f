-- Every two moving fixes of different vessels within a minute and 500 m.
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b,
       a.fix_id AS fix_id_a, b.fix_id AS fix_id_b,
       a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
       distance_m(a.lat, a.lon, b.lat, b.lon) AS dist_m,
       abs(seconds(a.ts) - seconds(b.ts)) AS dt_sec
FROM moving_fixes a
JOIN moving_fixes b ON epoch(b.ts) BETWEEN epoch(a.ts) - 60 AND epoch(a.ts) + 60
WHERE b.mmsi - a.mmsi > 0 AND dist_m <= 500
