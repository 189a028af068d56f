SELECT mmsi_a, mmsi_b, fix_id, mmsi, label, ts, seconds(ts) - seconds(collision_ts) AS offset_sec,
       lat, lon, sog, cog, speed_band
FROM ranked_pairs
JOIN labelled_fixes ON epoch(ts) BETWEEN epoch(collision_ts) - 600 AND epoch(collision_ts) + 600
WHERE mmsi IN (mmsi_a, mmsi_b)
