SELECT * EXCLUDE (dt_sec) FROM proximity_pairs
QUALIFY row_number() OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY round(dist_m, 3), ts_a, ts_b) = 1
