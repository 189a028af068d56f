SELECT mmsi_a, mmsi_b, mmsi, count(*) AS n_points, min(ts) AS start_ts,
       first(lat ORDER BY ts, fix_id) AS start_lat, first(lon ORDER BY ts, fix_id) AS start_lon,
       max(ts) AS end_ts,
       list(lat ORDER BY ts, fix_id) AS lats, list(lon ORDER BY ts, fix_id) AS lons
FROM track_points
GROUP BY ALL
