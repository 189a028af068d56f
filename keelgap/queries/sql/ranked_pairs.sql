SELECT mmsi_a, mmsi_b,
       row_number() OVER (ORDER BY s.danger_score DESC, round(s.dist_m, 3), mmsi_a, mmsi_b)
           AS event_rank,
       fix_id_a, fix_id_b, collision_ts, collision_lat, collision_lon, s.dist_m, s.danger_score
FROM best_per_pair JOIN danger_score s USING (mmsi_a, mmsi_b, ts_a, ts_b)
