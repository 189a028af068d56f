WITH boxes AS (
    SELECT DISTINCT utc_day(ts) AS day, mmsi,
           floor(epoch(ts) / 600) AS slot, floor(lat * 100) AS y, floor(lon * 100) AS x
    FROM moving_fixes),
traces AS (SELECT *, count(*) OVER (PARTITION BY day, mmsi) AS n FROM boxes QUALIFY n >= 3)
SELECT day, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM traces a JOIN traces b USING (day, slot, y, x)
WHERE a.mmsi < b.mmsi
GROUP BY day, a.mmsi, b.mmsi, a.n, b.n
HAVING similarity >= 0.5
