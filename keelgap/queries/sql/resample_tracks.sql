WITH once AS (
    SELECT mmsi, seconds(ts) AS t, lat, lon FROM cleaned_fixes
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY fix_id) = 1),
steps AS (SELECT *, lead(once) OVER (PARTITION BY mmsi ORDER BY t) AS n FROM once),
inside AS (SELECT *, unnest(range(t + 1, n.t)) AS s FROM steps WHERE n.t - t <= 600)
SELECT mmsi, to_timestamp(t) AS minute_ts, lat, lon, false AS interpolated
FROM once WHERE t % 60 = 0
UNION ALL
SELECT mmsi, to_timestamp(s), lat + (n.lat - lat) * (s - t) / (n.t - t),
       lon + (n.lon - lon) * (s - t) / (n.t - t), true
FROM inside WHERE s % 60 = 0
