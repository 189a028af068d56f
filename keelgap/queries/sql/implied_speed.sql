SELECT fix_id, mmsi, p.fix_id AS prev_fix_id,
       distance_km(p.lat, p.lon, lat, lon) AS step_km,
       seconds(ts) - seconds(p.ts) AS dt_sec,
       CASE WHEN dt_sec > 0 THEN (step_km / 1.852e0) / (dt_sec / 3600) ELSE 0 END AS implied_knots,
       implied_knots > 60 AS is_jump
FROM (SELECT *, lag(f) OVER (PARTITION BY mmsi ORDER BY ts, fix_id) AS p FROM filter_valid f)
