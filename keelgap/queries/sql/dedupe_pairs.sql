SELECT mmsi_a, mmsi_b, ts_a, ts_b, count(*) AS n_fix_pairs, min(dist_m) AS min_dist_m
FROM fix_pairs
WHERE dist_m <= 150 AND dt_sec <= 30
GROUP BY ALL
