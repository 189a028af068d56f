SELECT mmsi_a, coalesce(a.vessel_name, 'UNKNOWN') AS name_a,
       mmsi_b, coalesce(b.vessel_name, 'UNKNOWN') AS name_b,
       collision_ts, collision_lat, collision_lon, dist_m, danger_score
FROM ranked_pairs
LEFT JOIN resolve_names a ON a.mmsi = mmsi_a
LEFT JOIN resolve_names b ON b.mmsi = mmsi_b
WHERE event_rank = 1
