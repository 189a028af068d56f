SELECT day,
       (row_number() OVER (PARTITION BY day
            ORDER BY danger_score DESC, round(dist_m, 3), mmsi_a, mmsi_b))::INTEGER AS day_rank,
       mmsi_a, mmsi_b, collision_ts, dist_m, danger_score
FROM (SELECT *, utc_day(collision_ts) AS day FROM danger_score
      QUALIFY row_number() OVER (PARTITION BY day, mmsi_a, mmsi_b
                                 ORDER BY round(dist_m, 3), ts_a, ts_b) = 1)
QUALIFY day_rank <= 5
