SELECT incident_id, mmsi, count(*) AS n_fixes, min(ts) AS first_ts, max(ts) AS last_ts,
       min(dist_m) AS min_dist_m
FROM incident_surroundings
WHERE delay <= 600 AND dist_m <= 5556
GROUP BY ALL
