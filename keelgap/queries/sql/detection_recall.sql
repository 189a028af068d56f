SELECT verdict, min_score, count(*) AS n_incidents,
       count(*) FILTER (danger_score >= min_score AND abs(epoch(collision_ts) - epoch(ts)) <= 600)
           AS n_found,
       n_found / n_incidents AS recall
FROM (SELECT *, unnest([-20, 50, 100, 150, 200]) AS min_score FROM incidents) i
LEFT JOIN ranked_pairs r ON [r.mmsi_a, r.mmsi_b] = list_sort([i.mmsi_a, i.mmsi_b])
WHERE verdict IS NOT NULL
GROUP BY verdict, min_score
