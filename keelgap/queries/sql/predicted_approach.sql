WITH latest AS (
    SELECT *, floor(epoch(ts) / 60) * 60 AS start, start + 60 - epoch(ts) AS rest
    FROM steered_fixes
    QUALIFY row_number() OVER (PARTITION BY mmsi, start ORDER BY ts DESC, fix_id DESC) = 1),
motion AS (
    SELECT start, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b,
           (b.lon - a.lon) * 111195.08e0 * cos(radians((a.lat + b.lat) / 2))
               + b.east * b.rest - a.east * a.rest AS x,
           (b.lat - a.lat) * 111195.08e0 + b.north * b.rest - a.north * a.rest AS y,
           b.east - a.east AS u, b.north - a.north AS v
    FROM latest a JOIN latest b USING (start)
    WHERE a.mmsi < b.mmsi),
closest AS (
    SELECT *, sqrt(x * x + y * y) AS apart, -(x * u + y * v) / (u * u + v * v) AS wait,
           sqrt(pow(x + u * wait, 2) + pow(y + v * wait, 2)) AS miss
    FROM motion WHERE u <> 0 OR v <> 0)
SELECT to_timestamp(start) AS minute_ts, mmsi_a, mmsi_b,
       round(apart, 3) AS range_m, round(wait, 3) AS tcpa_sec, round(miss, 3) AS dcpa_m
FROM closest
WHERE apart <= 1852 AND wait > 0 AND wait <= 600 AND miss <= 150
