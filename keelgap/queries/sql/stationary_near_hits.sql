SELECT m.mmsi AS moving_mmsi, s.mmsi AS still_mmsi, count(DISTINCT m.ts) AS n_fixes,
       min(m.ts) AS first_ts, min(distance_m(m.lat, m.lon, s.lat, s.lon)) AS min_dist_m,
       max(m.sog) AS max_sog
FROM moving_fixes m
JOIN cleaned_fixes s ON epoch(s.ts) BETWEEN epoch(m.ts) - 180 AND epoch(m.ts) + 180
WHERE s.sog < 1 AND m.mmsi - s.mmsi <> 0 AND distance_m(m.lat, m.lon, s.lat, s.lon) <= 50
GROUP BY ALL
