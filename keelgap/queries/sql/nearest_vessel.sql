WITH latest AS (
    SELECT mmsi, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_ts, lat, lon FROM moving_fixes
    QUALIFY row_number() OVER (PARTITION BY mmsi, minute_ts ORDER BY ts DESC, fix_id DESC) = 1),
seen AS (
    SELECT a.mmsi, minute_ts, b.mmsi AS other, distance_m(a.lat, a.lon, b.lat, b.lon) AS metres
    FROM latest a JOIN latest b USING (minute_ts)
    WHERE a.mmsi <> b.mmsi AND metres <= 1852)
SELECT mmsi, minute_ts, count(other) AS n_neighbours,
       first(other ORDER BY round(metres, 3), other) AS nearest_mmsi,
       first(metres ORDER BY round(metres, 3), other) AS dist_m
FROM latest LEFT JOIN seen USING (mmsi, minute_ts)
GROUP BY ALL
