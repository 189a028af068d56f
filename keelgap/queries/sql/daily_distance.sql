WITH steps AS (
    SELECT mmsi, ts, sog, seconds(ts) - seconds(p.ts) AS dt,
           distance_km(p.lat, p.lon, lat, lon) / 1.852e0 AS miles
    FROM (SELECT *, lag(f) OVER (PARTITION BY mmsi ORDER BY ts) AS p FROM valid_per_second f))
SELECT mmsi, utc_day(ts) AS day, count(*) AS n_steps, sum(miles) AS distance_nm,
       sum(dt)::BIGINT AS underway_sec
FROM steps
WHERE dt <= 600 AND miles / (dt / 3600) <= 60 AND sog >= 1
GROUP BY ALL
