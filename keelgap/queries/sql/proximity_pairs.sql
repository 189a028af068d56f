SELECT * FROM fix_pairs
WHERE dist_m <= 150 AND dt_sec <= 30
QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b, ts_a, ts_b
                           ORDER BY round(dist_m, 3), fix_id_a, fix_id_b) = 1
