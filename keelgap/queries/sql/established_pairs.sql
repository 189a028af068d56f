WITH counts AS (SELECT mmsi, count(*) AS n FROM cleaned_fixes GROUP BY mmsi HAVING n >= 10)
SELECT mmsi_a, mmsi_b, row_number() OVER (ORDER BY event_rank) AS established_rank, event_rank,
       a.n AS n_fixes_a, b.n AS n_fixes_b, collision_ts, dist_m, danger_score
FROM ranked_pairs JOIN counts a ON a.mmsi = mmsi_a JOIN counts b ON b.mmsi = mmsi_b
