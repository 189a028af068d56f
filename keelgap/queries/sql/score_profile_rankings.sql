SELECT profile_id,
       (row_number() OVER (PARTITION BY profile_id
            ORDER BY score DESC, round(dist_m, 3), mmsi_a, mmsi_b))::INTEGER AS profile_rank,
       mmsi_a, mmsi_b, score::BIGINT AS profile_score, dist_m, event_rank
FROM (SELECT profile_id, mmsi_a, mmsi_b, r.dist_m, event_rank,
             CASE dist_points WHEN 50 THEN dist_close WHEN 30 THEN dist_medium ELSE dist_far END
             + CASE cog_points WHEN 40 THEN cog_large WHEN 20 THEN cog_medium ELSE 0 END
             + CASE sog_points WHEN 30 THEN sog_decel WHEN 15 THEN sog_accel ELSE 0 END
             + CASE sparse_points WHEN 0 THEN 0 ELSE sparse_gap END
             + CASE last_points WHEN 0 THEN 0 ELSE last_signal END AS score
      FROM ranked_pairs r JOIN score_components USING (mmsi_a, mmsi_b), score_profiles)
QUALIFY profile_rank <= 5
