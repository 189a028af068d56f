SELECT p.mmsi, p.ts AS gap_start, to_timestamp(epoch(p.ts) + dt_sec) AS gap_end, dt_sec AS gap_sec,
       p.lat, p.lon, step_km AS dist_km
FROM implied_speed JOIN fixes p ON p.fix_id = prev_fix_id
WHERE dt_sec > 120 AND p.sog BETWEEN 1 AND 45
