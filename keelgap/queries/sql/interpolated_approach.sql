WITH once AS (
    SELECT mmsi, epoch(ts) AS t, lat, lon FROM moving_fixes
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY fix_id) = 1),
legs AS (
    SELECT mmsi, t, lat, lon, lead(t) OVER track AS until,
           (lead(lat) OVER track - lat) / (lead(t) OVER track - t) AS d_lat,
           (lead(lon) OVER track - lon) / (lead(t) OVER track - t) AS d_lon
    FROM once WINDOW track AS (PARTITION BY mmsi ORDER BY t)
    QUALIFY until - t <= 60),
motion AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.t, b.t) AS since,
           least(a.until, b.until) - since AS duration, 111195.08e0 * cos(radians(a.lat)) AS wide,
           wide * (b.lon + b.d_lon * (since - b.t) - (a.lon + a.d_lon * (since - a.t))) AS x,
           111195.08e0 * (b.lat + b.d_lat * (since - b.t) - (a.lat + a.d_lat * (since - a.t))) AS y,
           wide * (b.d_lon - a.d_lon) AS u, 111195.08e0 * (b.d_lat - a.d_lat) AS v
    FROM legs a JOIN legs b ON a.t <= b.until AND b.t <= a.until
    WHERE b.mmsi - a.mmsi > 0),
nearest AS (
    SELECT *, CASE WHEN u = 0 AND v = 0 THEN 0
                   ELSE least(greatest(-(x * u + y * v) / (u * u + v * v), 0), duration) END AS s
    FROM motion)
SELECT mmsi_a, mmsi_b, round(min(sqrt(pow(x + u * s, 2) + pow(y + v * s, 2))), 3) AS min_dist_m
FROM nearest
WHERE sqrt(pow(x + u * s, 2) + pow(y + v * s, 2)) <= 150
GROUP BY ALL
