SELECT p.mmsi_a, p.mmsi_b, p.ts_a, p.ts_b, least(p.ts_a, p.ts_b) AS collision_ts,
       (lat_a + lat_b) / 2 AS collision_lat, (lon_a + lon_b) / 2 AS collision_lon,
       p.dist_m, s.danger_score
FROM proximity_pairs p JOIN scored_pairs s USING (fix_id_a, fix_id_b)
