WITH once AS (
    SELECT * FROM filter_valid
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY fix_id DESC) = 1)
SELECT *
FROM (SELECT mmsi, ts AS last_ts, lat, lon, sog,
             lead(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS resumed_ts FROM once)
WHERE sog BETWEEN 1 AND 45 AND distance_km(lat, lon, 55.225e0, 14.245e0) <= 92.6e0
  AND epoch(coalesce(resumed_ts, (SELECT max(ts) FROM once))) - epoch(last_ts) > 1800
