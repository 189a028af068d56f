SELECT mmsi_a, mmsi_b, ts_a, ts_b, fix_id_a, fix_id_b, dist_m,
       CASE WHEN dist_m <= 20 THEN 50 WHEN dist_m <= 50 THEN 30 ELSE 10 END AS dist_points,
       CASE WHEN a.delta_cog > 30 OR b.delta_cog > 30 THEN 40
            WHEN a.delta_cog > 15 OR b.delta_cog > 15 THEN 20 ELSE 0 END AS cog_points,
       CASE WHEN a.delta_sog <= -2 OR b.delta_sog <= -2 THEN 30
            WHEN a.delta_sog >= 2 OR b.delta_sog >= 2 THEN 15 ELSE 0 END AS sog_points,
       CASE WHEN a.report_interval_sec > 120 THEN -30 ELSE 0 END AS sparse_points,
       100 * greatest(a.is_last_signal, b.is_last_signal) AS last_points,
       dist_points + cog_points + sog_points + sparse_points + last_points AS danger_score
FROM proximity_pairs
JOIN fix_history a ON a.fix_id = fix_id_a
JOIN fix_history b ON b.fix_id = fix_id_b
